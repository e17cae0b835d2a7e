"""Column types of a file without a schema."""

import decimal
import uuid

from starspark.session import scratch_path
from starspark.sources.inference import apply_types, find_types, read_text_columns

FILE = """id,price,paid,at,note,none,code.no,huge
1,2.50,true,2013-02-01 10:00:00,"a ""b"", c",,007,123456789012345678901234567890123456789
-2,10,false,2013-02-28 00:00:00,,,x,1
3,,true,,12,,8,2
"""


def text_file(spark, content):
    path = scratch_path(spark, f"undeclared-{uuid.uuid4().hex}")
    spark.createDataFrame([(content.rstrip("\n"),)], "value string").coalesce(1).write.text(path)
    return read_text_columns(spark, path)


def test_types_come_from_all_values(spark):
    text = text_file(spark, FILE)
    types = find_types(text)
    assert [(r.column_name, r.value_type, r.filled) for r in types.orderBy("position").collect()] == [
        ("id", "whole", 3), ("price", "decimal", 2), ("paid", "boolean", 3), ("at", "timestamp", 2), ("note", "text", 2),
        ("none", "text", 0), ("code.no", "text", 3), ("huge", "whole", 3)]
    typed = apply_types(text, types)
    assert [t for _, t in typed.dtypes] == ["bigint", "decimal(4,2)", "boolean", "timestamp_ntz", "string", "string",
                                            "string", "string"]
    first = typed.where("id = 1").first()
    assert (first.price, first.note, first["code.no"]) == (decimal.Decimal("2.50"), 'a "b", c', "007")
    assert first.huge == "123456789012345678901234567890123456789"


def test_impossible_dates_are_text(spark):
    types = find_types(text_file(spark, "a,b\n2013-02-30 00:00:00,1\n"))
    assert [r.value_type for r in types.orderBy("position").collect()] == ["text", "whole"]


def test_file_without_rows(spark):
    text = text_file(spark, "a,b\n")
    types = find_types(text)
    assert [(r.value_type, r.filled) for r in types.collect()] == [("text", 0), ("text", 0)]
    assert apply_types(text, types).count() == 0
