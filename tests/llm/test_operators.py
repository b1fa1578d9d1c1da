"""Each text operator against a plain computation over small rows.

The rows hold nulls, empty and repeated texts, ties and columns whose names the operators use.
"""

import datetime as dt
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import (anchors, byte_repeats, packing, parity_join, personal_data, preference, repetition,
                          revisits, templates, winnowing)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, id string, key int, node int, found int"


def _texts():
    """Made-up texts: random words, near copies, shared passages and odd cases."""
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(400)]
    passage = " ".join(random.choices(vocabulary, k=45))
    texts = [" ".join(random.choices(vocabulary, k=random.randint(5, 150))) for _ in range(60)]
    for i in range(25):
        words = texts[i % 7].split()
        words[random.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [f"{t[:200]} {passage}\n{t[200:]}" for t in texts[:20]]
    texts += ["to be " * 300, "x" * 900, "", None, " \t\n", "one", "ONE", texts[3], "a b\n\na b\nc", "née\x0bß\x1fz"]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [*enumerate(texts), (3, texts[3]), (None, texts[4]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, None, 2) for i, t in rows], COLUMNS).repartition(3).cache()


def _same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("exact", [False, True])
def test_near_duplicates(docs, rows, exact):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                component = [component[j] if c == component[i] else c for c in component]
    least = defaultdict(list)
    for (doc, _), c in zip(rows, component):
        least[c] += [doc] if doc is not None else []
    _same(parity_join.near_duplicates(docs, exact=exact), [
        (doc, len(s), min(least[c], default=None) if s else doc) for (doc, _), s, c in zip(rows, sets, component)])


def test_many_common_keys_make_few_pairs(spark):
    """A text is compared with few members of a group, however many keys it shares with them."""
    keys = spark.createDataFrame([(node, list(range(60))) for node in range(1, 61)], "node long, keys array<long>")
    components = spark.createDataFrame([(node, 1) for node in range(1, 60)], "node long, component long")
    pairs = parity_join._with_main(parity_join._shares(keys, components, 1), last=True).collect()
    assert 1 <= len(pairs) <= parity_join.CHOICES and {p["b"] for p in pairs} == {60}


def test_groups_of_near_copies(spark):
    """Exact and default search agree on made-up groups whose members differ from each other."""
    random.seed(11)
    texts = []
    for closeness in [(25, 60)] * 3 + [(60, 120)] * 3:
        base = random.choices(range(5000), k=random.randint(40, 400))
        for _ in range(40):
            words = list(base)
            for at in random.sample(range(len(base)), len(base) // random.randint(*closeness)):
                words[at] = random.randrange(5000)
            texts.append(" ".join(map(str, words)))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = parity_join.near_duplicates(frame).collect()
    assert sorted(found) == sorted(parity_join.near_duplicates(frame, exact=True).collect())
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    component = {r["doc_id"]: r["component_id"] for r in found}
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 4 * len(a & b) >= 3 * len(a | b)]
    assert len(linked) > 300
    assert all(component[i] == component[j] for i, j in linked)
    assert len(set(component.values())) == len(texts) - _joins(len(texts), linked)


def _joins(count, linked):
    """Links that join two components."""
    top, joins = list(range(count)), 0
    for i, j in linked:
        if top[i] != top[j]:
            joins += 1
            top = [top[j] if t == top[i] else t for t in top]
    return joins


def test_sketches_never_exceed_the_difference():
    random_values = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(random_values.integers(0, 1 << 12, 300).astype(np.uint64)) for _ in "ab")
        x, y = (np.unpackbits(parity_join.sketches(v, 1)) for v in (a, b))
        assert np.count_nonzero(x != y) <= len(np.setxor1d(a, b))


def test_passages_that_occur_earlier(docs, rows):
    last = 1 << 62
    first = {}
    cut = [(last if doc is None else doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, words in cut:
        for k in range(len(words) - 19):
            passage = tuple(words[k:k + 20])
            first[passage] = min(first.get(passage, (doc, k)), (doc, k))
    expected = []
    for doc, words in cut:
        gone = {i for k in range(len(words) - 19) if first[tuple(words[k:k + 20])] < (doc, k) for i in range(k, k + 20)}
        expected.append((None if doc == last else doc, len(words), len(gone),
                         " ".join(w for i, w in enumerate(words) if i not in gone)))
    _same(anchors.remove_repeated_passages(docs), expected)


def _repeated_bytes(texts):
    counts = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    for text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 199):
            if counts[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        yield gone


def test_repeated_bytes(docs, rows):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc, _), text, gone in zip(rows, texts, _repeated_bytes(texts)):
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected.append((doc, len(text), int(gone.sum()), runs, bytearray(b for b, g in zip(text, gone) if not g)))
    _same(byte_repeats.remove_repeated_bytes(docs), expected)


def test_large_shards_are_thinned_without_loss():
    texts = [(t or "").encode() for t in _texts()]
    stretches = sorted({t for t in texts if len(t) >= 200})
    kept = [np.zeros(len(s), dtype=bool) for s in stretches]
    for i, low, high in byte_repeats.thinned(stretches):
        kept[i][low:high] = True
    for found, gone in zip(kept, _repeated_bytes(stretches)):
        assert (found == gone).all()


def test_repetition(docs, rows):
    expected = []
    for doc, text in rows:
        text = text or ""
        words, places = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = len({i for at in places.values() if len(at) > 1 for k in at for i in range(k, k + 8)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected.append((doc, len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated,
                         len(words) < 20 or 100 * repeated > 30 * len(words)))
    found = repetition.repetition_rules(docs)
    _same(found.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    assert found.where("base_failed and kept").isEmpty()


def test_benchmark_leaks(spark, docs, rows):
    items = [(1, " ".join((rows[0][1] or "").split()[2:30])), (2, "ONE"), (3, None), (4, "..."), (20, rows[0][1]), (None, "née")]
    cut = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t in rows]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])] |= {str(item)} if item is not None else set()
    expected = []
    for (doc, _), words in zip(rows, cut):
        hits, held = set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hits |= set(range(k, k + len(window)))
                    held |= names
        expected.append((doc, len(words), len(hits), len(held), sorted(held), bool(hits)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    _same(winnowing.find_leaks(docs, benchmark), expected)
    assert winnowing.drop_leaks(docs, benchmark).count() == sum(not e[-1] for e in expected)


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.coalesce(1), path, windows=(64, 256)).collect()
    expected = Counter(zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID],
                                           dtype="<u4").tobytes()) for _, t in rows)
    sequences, texts, found = defaultdict(list), defaultdict(list), Counter()
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length, p.window))
        texts[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for members in sequences.values():
        end = 0
        for offset, length, window in sorted(members):
            assert offset == end and window & (window - 1) == 0
            end += length
        assert end == members[0][2]
    for (_, tokens), parts in texts.items():
        copies = sum(len(ids) for _, ids in parts) // 4 // tokens
        if copies == 1:
            found[zlib.crc32(b"".join(ids for _, ids in sorted(parts)))] += 1
    assert not found - expected and sum(found.values()) >= len(rows) - 8


def test_personal_data(spark):
    # Made-up identifiers.
    texts = [f"please write to agent number user{i}@mail.example.com before noon" for i in range(8)]
    texts += ["please write to agent number user9(at)mail1 before noon", "ip 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111.",
              "call +1 (555) 010-9999 now", "version 2.0", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == "please write to agent number <email> before noon" == masked[8]
    assert masked[9:] == ["ip 10.0.0.256 and <ip>", "card <card>.", "call <phone> now", "version 2.0", None, ""]


def _masked(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]


def test_unknown_numbers_do_not_weaken_a_pattern(spark):
    # Made-up numbers.
    known = [f"you can call me at +1 555 010 {i:04d} after lunch" for i in range(100)]
    unseen = [f"you can call me at 555-010-{i:04d} after lunch" for i in range(90)]
    years = [f"it was built in {i} by hand" for i in range(1900, 1950)] + [
        f"it was built in +1 555 011 {i:04d} by hand" for i in range(6)]
    masked = _masked(spark, known + unseen + years)
    assert set(masked[:190]) == {"you can call me at <phone> after lunch"}
    assert masked[190:240] == years[:50]


def test_found_identifiers_lead_to_new_patterns(spark):
    # Made-up numbers.
    texts = [f"you can call me at +1 555 010 {i:04d} after lunch" for i in range(6)]
    texts += [f"you can call me at 555-012-{i:04d} after lunch" for i in range(6)]
    texts += [f"his private line is 555-012-{i:04d} since May" for i in range(6)]
    texts += ["his private line is 555-013-0001 since May"]
    assert set(_masked(spark, texts)[12:]) == {"his private line is <phone> since May"}


def test_numbers_in_groups_are_masked_whole(spark):
    # Made-up numbers.
    texts = [f"you can call me at +1 555 010 {i:04d} after lunch" for i in range(6)]
    numbers = ["(555) 010-9999", "555 010 9999", "030 / 5550 101", "[555] 010 99 99", "555-010-9999"]
    texts += [f"you can call me at {number} after lunch" for number in numbers]
    assert set(_masked(spark, texts)) == {"you can call me at <phone> after lunch"}


def test_quality_ranks_held_out_texts(spark):
    random.seed(5)
    good = [" ".join(random.choices(["alpha", "beta", "gamma", "delta", "of", "the"], k=60)) + "." for _ in range(150)]
    bad = [" ".join(w + "***" for w in t.split()) for t in good[:60]]
    texts = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = preference.learn_quality(docs, labels)
    scored = docs.select("doc_id", preference.quality_score(model, "text").alias("s"), preference.held_out("doc_id").alias("out"))
    for row in scored.collect():
        assert 0 <= row["s"] <= 1
        if row["out"] and row["doc_id"] < 500:
            assert (row["s"] >= preference.CUT_SCORE) == (row["doc_id"] < 150)


def test_quality_learns_from_every_label(spark):
    """The only bad ones of 24,000 made-up texts are told apart, wherever their ids fall."""
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id").where(~preference.held_out("doc_id"))
    bad = [r["doc_id"] for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(40).collect()]
    is_bad = F.col("doc_id").isin(bad)
    docs = ids.select("doc_id", F.when(is_bad, "## a** $$b ##").otherwise(F.concat(F.lit("some plain words and "), "doc_id")).alias("text"))
    model = preference.learn_quality(docs, ids.select("doc_id", F.when(is_bad, 0).otherwise(1).alias("quality")))
    rejected = docs.where(preference.quality_score(model, "text") < preference.CUT_SCORE)
    assert sorted(r["doc_id"] for r in rejected.collect()) == sorted(bad)


def test_main_text(spark):
    pages = []
    for i in range(12):
        pages.append((i, f"https://a.example/{i}", f"""<html><head><title>t</title><script>var x="</p><p>no";</script></head><body>
            <nav><p>menu {i}</p></nav><article><h1>Title {i}</h1><p>One &amp; <b>two<br>{i}</b><p>Next</p>
            <div>Read our rules</div><div class="comments"><p>first {i}</p></div></article><footer>f</footer></body></html>"""))
    pages += [(20, None, "plain"), (21, "https://b.example", None), (22, "https://b.example", "<p>a<p>  b ")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in templates.extract_main_text(frame, least_share=0.9).collect()}
    # "Next" and the rules are on every page of the host.
    assert all(found[i] == f"Title {i}\n\nOne & two {i}" for i in range(12))
    assert (found[20], found[21], found[22]) == ("plain", "", "a\n\nb")


def test_elements_drawn_from_a_stock_are_template(spark):
    """Found by recurrence alone: the class names say nothing."""
    pages = [(i, f"https://a.example/{i}", f"<div class=x7><a>menu {i % 4}</a></div><div class=x8>text {i}<p>more {i}</p></div>"
              f"<div class=x9>once {i}</div><p>same</p>") for i in range(20)]
    pages += [(20 + i, f"https://b.example/{i}", "<div class=x7>menu</div><p>same</p>") for i in range(3)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_template"]) for r in templates.extract_main_text(frame).collect()}
    assert found == {i: (f"text {i}\n\nmore {i}\n\nonce {i}", 2) if i < 20 else ("menu\n\nsame", 0) for i in range(23)}


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><nav>n</nav><article>a</article><div class=sidebar>s</div></body>", "a"),
    ("<div class='with-sidebar'><article>a</article><p>b</p></div>", "a"),
    ("<form><nav>n</nav><article>a</article><input></form>", "a"),
    ("<form><nav>n</nav><h1>t</h1><p>a</p></form>", "t\n\na"),
    ("<header>h</header><article><header><h1>t</h1></header><p>a</p><form>f</form><footer>x</footer></article>", "t\n\na"),
    ("<article>a</article><div class=comments><article>c</article></div>", "a"),
    ("<p>a</p><form>f</form>", "a"), ("<nav>n</nav>", ""), ("", "")])
def test_elements_that_hold_the_article_stay(html, text):
    assert templates.main_text(html, set()) == (text, 0)


def test_revisits(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)

    rows = [(1, "http://www.a.example/x/?utm_source=q", at(1), 200, {"etag": "1", "type": "html", "date": "a"}),
            (2, "https://a.example/x#top", at(1, 5), 304, {"etag": "1", "date": "b", "type": "no"}),
            (3, "https://a.example/x", at(3), 304, {"etag": "2"}), (4, "https://a.example/x", at(4), 304, None),
            (5, "https://a.example/x", at(1), 304, {"etag": "1"}), (6, None, at(4), 304, {"etag": "1"}),
            (7, "https://a.example/x", at(5), 200, {"etag": "2"}), (8, "https://a.example/x", at(9), 304, {"etag": "2"})]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r["record_id"]: (r["payload_id"], r["outcome"], r["merged_headers"]) for r in revisits.resolve_revisits(captures).collect()}
    assert found == {2: (1, "resolved", {"etag": "1", "type": "html", "date": "b"}), 3: (None, "changed", None),
                     4: (None, "unproven", None), 5: (None, "missing", None), 6: (None, "missing", None),
                     8: (7, "resolved", {"etag": "2"})}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (parity_join.near_duplicates(none), anchors.remove_repeated_passages(none), repetition.repetition_rules(none),
                   byte_repeats.remove_repeated_bytes(none), winnowing.find_leaks(none, benchmark),
                   personal_data.find_personal_data(none)):
        assert result.count() == 0
    assert winnowing.find_leaks(docs, benchmark).where(F.col("contaminated")).isEmpty()
    assert personal_data.mask_personal_data(none).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_labels_of_one_kind_reject_nothing(spark, docs, labels):
    model = preference.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = docs.select(preference.quality_score(model, "text").alias("score"))
    assert scores.where(F.col("score") >= preference.CUT_SCORE).count() == docs.count()


def test_letters_beyond_ascii_keep_their_case(spark):
    """A final sigma is written differently, but no letter beyond A-Z is changed."""
    docs = spark.createDataFrame([(1, "x \u0391\u03a3.b y"), (2, "x \u03b1\u03c3.b y")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "\u0391\u03a3 B")], "item_id long, text string")
    assert sorted((r["doc_id"], r["n_hit"]) for r in winnowing.find_leaks(docs, items).collect()) == [(1, 2), (2, 0)]


def test_masking_with_columns_of_any_name(spark):
    # Addresses made up for the test.
    rows = [(1, "write to a@b.example now", 5, "x"), (1, "write to a@b.example now", 5, "x"), (2, None, 6, None), (None, "", 7, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ref int, spans string")
    masked = [(i, text and text.replace("a@b.example", "<email>"), *rest) for i, text, *rest in rows]
    _same(personal_data.mask_personal_data(frame), masked)


@pytest.mark.parametrize("url, page", [
    ("http://a.example:80/x/", "a.example/x"), ("https://www.a.example:443/x", "a.example/x"), ("http://a.example:8080/x", "a.example:8080/x"),
    ("https://a.example:80", "a.example:80"), ("//A.example?b=1&a=2", "a.example?a=2&b=1"), ("a.example/x", None), ("", None), (None, None)])
def test_canonical_urls(spark, url, page):
    assert spark.createDataFrame([(url,)], "url string").select(revisits.canonical_url(F.col("url"))).first()[0] == page
