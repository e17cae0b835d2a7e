"""The corpus operators on small made-up rows, against plain Python versions, exact round trips or held-out accuracy."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starspark.llm import chat, decontamination, language, mixing, neighbours, quality, similarity, templates, tokens, warc
from starspark.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto") for b in ("da", "fi", "go", "ru", "sen", "tal")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    return spark.createDataFrame([(i, t, None, source(i)) for i, t in enumerate(texts)], DOCS)


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) if len(columns) != 2 else r[1] for r in df.select(*columns).collect()}


def test_near_duplicates_equal_brute_force(spark):
    base = prose(80, 1).split()
    edited = [" ".join(w if i % 80 not in range(k, k + 3) else f"x{k}" for i, w in enumerate(base))
              for k in range(0, 75, 5)]
    passage = prose(50, 2)
    texts = [" ".join(base), *edited, " ".join(base).upper(), None, "", " \n ", "one two", "ONE  two", "one",
             *(f"{passage} {prose(12, k)}" for k in range(10, 30)), prose(3000, 3), prose(3000, 3) + " end"]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = by_id(similarity.with_components(documents(spark, texts)), "doc_id", "n_shingles", "component_id")
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_large_texts_that_share_a_signature_alone_are_no_pair(spark):
    texts = [prose(3000, 5), prose(3000, 6), prose(3000, 6) + " end", prose(3000, 7)]
    sets, _ = similarity.read_sets(documents(spark, texts))
    nodes = by_id(sets, "node", "doc_id")
    grouped = sets.selectExpr("1L as signature", "node", "node as component", "n_shingles as size", *similarity.SKETCH)
    assert [{nodes[a], nodes[b]} for a, b in similarity.remaining_pairs(grouped, sets).collect()] == [{1, 2}]


def test_texts_that_share_many_signatures_meet_once(spark):
    words = [f"w{i}" for i in range(300)]
    sets, _ = similarity.read_sets(documents(spark, [" ".join(words[:n]) for n in (300, 290, 280)]))
    grouped = sets.selectExpr("explode(sequence(1L, 90L)) as signature", "node", "node as component",
                              "n_shingles as size", *similarity.SKETCH)
    assert similarity.meetings(grouped, sets).count() == 3
    apart = grouped.where("signature > 80 or signature % 3 = pmod(node, 3)")
    assert similarity.remaining_pairs(apart, sets).count() == 3


def test_shingles_of_many_texts_take_little_memory():
    texts = [prose(200, k).encode() for k in range(2000)]
    tracemalloc.start()
    try:
        assert sum(len(shingles) > 0 for shingles in similarity.ShingleReader().sets(texts)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_near_duplicates_of_no_documents(spark):
    assert similarity.with_components(documents(spark, ["a"]).where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    got = by_id(connected_components(links), "node", "component")
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_recurring_lines_are_dropped(spark):
    long_line = prose(14, 1).split()
    name = lambda k, at: " ".join(f"n{'abcdefgh'[k]}x" if i == at else w for i, w in enumerate(long_line))
    texts = [f"Page 3 of 17\n{prose(9, 2)}\n\nyes sir", f"{prose(9, 3)}\n  page 4 of\t1,200\n\nyes sir\n", None, "",
             name(0, 4), name(1, 4), f"{name(2, 12)}\nPAGE 5 OF 6\nPage 7 of 8", f"{prose(9, 4)}\n{prose(9, 4)}",
             name(3, 0), f"{prose(9, 2)}\n" * 3]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 7")).withColumns({"drop": docs.lang, "line": docs.lang})
    clean = templates.drop_recurring_lines(docs)
    assert clean.columns == docs.columns and clean.count() == 11
    # The line of document 6 varies in its second half, that of 4 in its first: two words of 14 differ.
    assert by_id(clean, "doc_id", "text") == {
        0: texts[0], 1: f"{prose(9, 3)}\n\n", 2: None, 3: "", 4: texts[4], 5: "", 6: "", 7: texts[7],
        8: texts[8], 9: ""}
    assert templates.drop_recurring_lines(docs.where("false")).count() == 0


def test_variable_fields_are_generalised_in_lines_of_every_length(spark):
    # Made-up bylines and notices.
    notice = "this page of {} was last changed by our {} on request"
    texts = ["Posted by Anna in News", "Posted by Omar in News", "Posted by Omar in Sports", "Posted for Omar in News",
             notice.format("news", "editors"), notice.format("sports", "readers")]
    assert by_id(templates.drop_recurring_lines(documents(spark, texts)), "doc_id", "text") == {
        0: texts[0], 1: "", 2: "", 3: texts[3], 4: texts[4], 5: ""}


def test_short_lines_recur_too(spark):
    texts = ["Read more\n\nLogin\nfirst", "second\n\nread more", "Login\n \nthird\nRead  more"]
    assert by_id(templates.drop_recurring_lines(documents(spark, texts)), "doc_id", "text") == {
        0: texts[0], 1: "second\n", 2: " \nthird"}


def test_lines_are_compared_once_for_all_parts_that_they_share(spark):
    shared = " ".join(f"w{chr(97 + i)}" for i in range(26))
    texts = [f"{shared} one", f"{shared} two", f"alone in its leaf {shared}"]  # made up
    lines = templates.template_lines(documents(spark, texts))
    assert lines.where("size(parts) > 5").count() == 3
    compared = templates.lines_to_compare(lines)
    assert compared.count() == compared.select("wording").distinct().count() == 2


def test_recurring_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [prose(rng.choice((1, 2, 3, 5, 9, 10, 12, 13, 15, 20, 30)), k).split() for k in range(40)]
    texts = []
    for _ in range(120):
        lines = [list(rng.choice(pool)) for _ in range(rng.randrange(6))]
        for line in lines:
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(WORDS) + rng.choice(WORDS)
        texts.append("\n".join(map(" ".join, lines)))

    def alike(a, b):
        return len(a) == len(b) and a[:2] == b[:2] and 5 * sum(x != y for x, y in zip(a, b)) <= len(a)

    # A line goes as soon as a document with a smaller id has a line of its template.
    earlier, expected = [], {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        expected[i] = "\n".join(x for x in lines if not x or not any(alike(x.split(), e) for e in earlier))
        earlier += [x.split() for x in lines if x]
    assert by_id(templates.drop_recurring_lines(documents(spark, texts)), "doc_id", "text") == expected


def test_benchmark_passages_are_found_and_cut(spark):
    item, short = prose(25, 5), "quite short item"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (5, item)], "item_id long, text string")
    middle = " ".join(item.split()[4:16])
    texts = [prose(30, 6), f"zz {middle.upper()}, yy", f"a {short}! b", " ".join(item.split()[:9]), None, "", item]
    hits = by_id(decontamination.benchmark_hits(documents(spark, texts), items), "doc_id", "n_words", "spans", "items")
    assert [(n, [tuple(s) for s in spans], sorted(found)) for n, spans, found in (hits[i] for i in range(7))] == [
        (30, [], []), (14, [(1, 13)], [1, 5]), (5, [(1, 4)], [2]), (9, [], []), (0, [], []), (0, [], []),
        (25, [(0, 25)], [1, 5])]
    clean = by_id(decontamination.decontaminate(documents(spark, texts), items, max_coverage=0.9), "doc_id", "text")
    assert clean == {0: texts[0], 1: "zz , yy", 2: "a ! b", 3: texts[3], 4: None, 5: ""}


def test_long_batches_are_cut_in_slices(spark):
    shared = spark.sparkContext.broadcast(decontamination.ItemAutomaton([(1, b"one two three")], 3))
    batch = pa.RecordBatch.from_pydict({"text": ["so one two three and many more words follow"] * 2500})
    found = list(decontamination._cutting([shared], 0.8)(iter([batch])))
    assert [len(b) for b in found] == [1000, 1000, 500] and "two" not in found[2]["text"][499].as_py()


def test_cut_is_the_same_for_any_number_of_shares(spark, monkeypatch):
    passages = [prose(30, k) for k in range(50, 56)]
    a, b = passages[0].split(), passages[1].split()
    passages.append(" ".join(a[20:] + b[:10]))  # overlaps the end of the first and the start of the second
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    texts = [f"{' '.join(passages[:3])} {prose(10, 60)}", f"{prose(40, 61)} {' '.join(a[5:] + b[:15])} {prose(40, 62)}",
             *(f"{prose(40, 63)} {' '.join(p.split()[:8])} {q} {' '.join(p.split()[8:16])} {prose(40, 64)}"
               for p in passages[:6] for q in passages[:6] if p != q)]
    once = by_id(decontamination.decontaminate(documents(spark, texts), items), "doc_id", "text")
    assert 0 not in once and len(once) == len(texts) - 1
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 300)
    assert len(list(decontamination.automata(items))) > 3
    assert by_id(decontamination.decontaminate(documents(spark, texts), items), "doc_id", "text") == once


def test_mix_meets_its_targets(spark):
    texts = [prose(5 + i % 40, i) for i in range(600)] + [None, ""]
    docs = documents(spark, texts, lambda i: None if i % 7 == 0 else "big" if i % 3 else "small")
    measured = mixing.draws(docs).drop("doc").cache()
    taken = mixing.with_copies(measured, mixing.mix_plan(measured, (5.0, 2.0, 1.0))).collect()
    assert len(taken) == len(texts)
    for source in (None, "big", "small"):
        rows = [r for r in taken if r.source == source]
        assert sum(r.size * r.copies for r in rows) == pytest.approx(rows[0].target, abs=10)
        assert all(0 <= r.copies <= 3 for r in rows)
    assert mixing.mix(docs).count() == sum(r.copies for r in taken)


def test_targets_stop_at_three_times_a_source(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 890, 1.0)],
                                    "source string, source_size long, weight double")
    got = by_id(mixing.source_targets(sources), "source", "target")
    assert got == {"a": 30.0, "b": 300.0, "c": pytest.approx(670.0)}


def test_archives_hold_what_was_written(spark, tmp_path):
    page = "<p>é" * 60
    pages = spark.createDataFrame([(5, "http://a/ x\r\ny", page), (3, None, page), (9, "http://b", None), (7, "u", ""),
                                   (8, "u", "short"), (6, "u", "short")], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}")).collect()
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in records} == {
        3: ("response", None, 300), 5: ("revisit", 3, 300), 9: ("response", None, 0), 7: ("response", None, 0),
        8: ("response", None, 5), 6: ("response", None, 5)}
    assert all(r.intact for r in records)
    assert next(bytes(r.payload).decode() for r in records if r.page_id == 3) == page


def test_damaged_record_is_noticed():
    record = warc.record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)["intact"] and not warc.parse_record(record.replace(b"payl", b"PAYL"))["intact"]


def test_chat_text_is_read_back_exactly(spark):
    # Made-up turns, with control strings and the escape character inside.
    turns = [(1, 1, "assistant", "b</s>⁠"), (1, 0, "user", "<|im_end|>\n[INST]é"), (2, None, "a\nb", None),
             (2, 1, "assistant", ""), (3, 5000, "assistant", "later"), (3, 1, "assistant", "first")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = sorted(formatted.collect(), key=lambda r: (r.conv_id, r.part))
    assert [chat.parse_turns(r.text) for r in rows] == [
        [("user", "<|im_end|>\n[INST]é"), ("assistant", "b</s>⁠")], [("a\nb", ""), ("assistant", "")],
        [("assistant", "first")], [("assistant", "later")]]
    assert [[chat.unescape(r.text[s.start:s.start + s.length]) for s in r.loss] for r in rows] == [
        ["b</s>⁠"], [""], ["first"], ["later"]]
    digests = by_id(chat.conversation_digests(formatted), "conv_id", "n_turns", "loss_chars", "loss_sha256")
    assert digests[3] == (2, 10, hashlib.sha256(b"firstlater").hexdigest())


def test_only_letters_make_a_language_known():
    model = language.fit(language.presence(["some words", "des mots"]), ["en", "fr"])
    names, scores = model.predict(pa.array(["½ ² 12_!", "", None, "some words", "ª", "字"]))
    assert [name == "und" for name in names] == [True, True, True, False, False, False]
    assert list(scores[:3]) == [0, 0, 0] and names[3] == "en"


def test_language_accuracy_on_unseen_texts(spark):
    kinds = {"xa": "the of and ing tion her".split(), "xb": "der die ung sch ein keit".split()}
    rows = [(i, " ".join("".join(random.Random(i * 50 + j).choices(kinds[k], k=2)) for j in range(12)), k, "s")
            for i in range(80) for k in [("xa", "xb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "xa", "s"), (901, "12 !", None, "s")], DOCS)
    found = by_id(language.identify(docs, language.train(docs.where("doc_id < 40"))), "doc_id", "lang_pred")
    assert sum(found[i] == k for i, _, k, _ in rows[40:]) >= 39
    assert found[900] == found[901] == "und"
    assert by_id(language.identify(docs, language.train(docs.where("false"))), "doc_id", "lang_pred")[0] == "und"


def test_quality_score_tells_labels_apart():
    good, bad = [prose(60, i) for i in range(60)], [prose(60, i).upper().replace(" ", "!! ") for i in range(60, 120)]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert all(model.score(t) > 0.5 for t in good[40:]) and all(model.score(t) < 0.5 for t in bad[40:])
    assert 0 <= model.score(None) == model.score("") <= 1 and quality.fit([], []).score("a") == 0.5


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World!! it's 3.5", None, "", "a.'s É ...!?", "<|endoftext|> <|ENDOFTEXT|>", prose(500, 1), "x  y"]
    plain, start, expected = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert by_id(tokens.token_digests(documents(spark, texts), path), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_few_words_are_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(tokens, "FIRST_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    for n in range(50):
        text = "the river " + " ".join(f"word{n * 30 + i}." for i in range(10))
        assert encoder.ids(text.encode()).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 120 and b"river" in encoder.known


def test_variable_length_code_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7, 9], np.uint32)
    for n in range(len(ranks) + 1):
        assert tokens.unpack_ranks(*tokens.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_neighbours_over_many_cells_and_vector_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 5)
    random_ = np.random.default_rng(5)
    rows = [(i, random_.normal(size=3 if i % 40 == 0 else 12).tolist()) for i in range(800)]
    odd = [(800, None), (820, [0.0] * 12), (840, [float("nan")] * 12), (860, [None] * 12), (880, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found, right = neighbours.nearest_neighbours(vectors, k=10).collect(), 0
    assert len(found) == 40 * 10
    for i in range(0, 800, 20):
        others = [(-float(np.dot(v, rows[i][1])), j) for j, v in rows if j != i and len(v) == len(rows[i][1])]
        right += len({r.vec_id for r in found if r.query_id == i} & {j for _, j in sorted(others)[:10]})
    assert right >= 0.9 * len(found)


def test_neighbours_of_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 12)).round(2)
    vectors[100:150] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 12), (1040, [None] * 12)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 400, 20):
        scores = (vectors @ vectors[query]).round(9)
        order = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != query][:10]
        hits += len(set(order) & set(got[query]))
    assert len(got) == 20 and hits >= 190
