"""The text operators against brute force on small rows, with nulls, empty and very long texts, and repeats."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txwatch.llm import decontamination, fingerprints, packing, pii, quotations, secrets, sharding, simhash, substrings, toxicity

WORDS = ["red", "Blue", "tree", "stone", "river", "12", "été", "sky,", "cloud.", "a"]


def _texts():
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(0, 90))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7] + " end", "x " + texts[9], None, "", " \t\n", "word " * 20_000, texts[11] + "\n" + texts[12]]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a column whose name an operator might also use."""
    return spark.createDataFrame([(i, t, "own") for i, t in _texts()], "doc_id bigint, text string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, score string")


def test_near_duplicates_match_all_pairs(docs, empty):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {}
    for i, text in _texts():
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == root
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_different_texts_of_one_id_both_stay(spark):
    rnd = random.Random(8)
    one, two = (" ".join(f"w{rnd.randrange(10**6)}" for _ in range(300)) for _ in range(2))
    rows = [(1, one), (1, two), (2, two), (2, two), (None, one), (None, "alone here"), (None, "alone here")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (1, two), (0, "alone here")])


def test_crowded_buckets_give_the_same_groups(spark):
    rnd = random.Random(2)
    centres = [rnd.getrandbits(63) for _ in range(4)]
    values = {c ^ (1 << rnd.randrange(12)) ^ (1 << rnd.randrange(12)) ^ (1 << rnd.randrange(12)) for c in centres for _ in range(150)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    label = {v: v for v in values}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert all(label[a] == label[b] for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_benchmark_passages_match_a_plain_search(spark, docs):
    texts = _texts()
    items = [(1, " ".join(texts[3][1].split()[2:20])), (2, "blue"), (3, None), (4, "..."), (5, texts[20][1])]
    got = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i), tuple(w[k:k + 10])) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    for row in got.collect():
        words, hits, owners = split(row.doc.text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hits |= set(range(k, k + len(window)))
                    owners.add(item)
        assert (row.n_words, sorted(row.hits), row["items"]) == (len(words), sorted(hits), sorted(owners))


def test_repeated_passages_match_counted_windows(docs, empty):
    texts = {i: (t or "").encode().split() for i, t in _texts()}
    count = Counter(tuple(w[k:k + 35]) for w in texts.values() for k in range(len(w) - 34))
    for row in substrings.without_repeated_passages(docs).collect():
        words = texts[row.doc_id]
        gone = {p for k in range(len(words) - 34) if count[tuple(words[k:k + 35])] > 1 for p in range(k, k + 35)}
        assert row.kept == b" ".join(w for p, w in enumerate(words) if p not in gone).decode()
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
    assert substrings.without_repeated_passages(empty).count() == 0


def test_strict_personal_data_matches_plain_patterns(spark, empty):
    # Invented addresses and numbers.
    texts = ["mail a.b@c-d.example.com, +49 (30) 123-4567!", "4111 1111 1111 1111 and 4111 1111 1111 1112", "1.2.3.4.5.6.7.256",
             "a@b.c_x@d.e 010.020.030.040", None, "", "1" * 30_000, "a" * 30_000 + "@", "é +1 23 +123456789"]
    spans = pii.with_strict_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r.doc_id: {k: [(s.start, s.end) for s in r[k]] for k in pii.PATTERNS} for r in spans.collect()}
    assert got[0] == {"email": [(5, 24)], "ip": [], "card": [], "phone": [(26, 43)]}
    assert got[1]["card"] == [(0, 19)]
    assert got[2]["ip"] == [(0, 7)]
    assert got[3]["email"] == [(0, 5), (5, 11)] and got[3]["ip"] == [(12, 27)]
    assert not any(any(got[i].values()) for i in (4, 5, 6, 7))
    assert got[8]["phone"] == [(8, 18)]
    clean = pii.redacted(spark.createDataFrame([(1, texts[0]), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert clean[0].text == "mail [email], [phone]!" and clean[1].text is None
    assert pii.redacted(empty).count() == 0


def test_looser_forms_are_learnt_from_the_words_before_them(spark):
    # Invented addresses and numbers; half of the personal ones are named.
    rnd = random.Random(6)
    digits = lambda n: "".join(rnd.choices("123456789", k=n))
    texts = []
    for i in range(200):
        phone, mail = ("phone", "mail") if i % 2 else ("or", "or")
        texts += [f"{phone} +49 {digits(3)} {digits(7)} now", f"{mail} jo{digits(2)}@example.org now",
                  f"{phone} 0{digits(3)} {digits(7)} now", f"{mail} jo{digits(2)} (at) example.org now", f"order {digits(8)} now"]
    clean = pii.redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    forms = [{r.text.split(" ", 1)[1] for r in clean[k::5]} for k in range(5)]
    assert forms[:4] == [{"[phone] now"}, {"[email] now"}, {"[likely] now"}, {"[likely] now"}]
    assert [r.text for r in clean[4::5]] == texts[4::5]


def test_texts_full_of_addresses_take_time_in_step_with_their_length(spark):
    rnd = random.Random(2)
    # Invented addresses of a made-up server log.
    texts = [" ".join(".".join(str(rnd.randrange(1, 250)) for _ in range(4)) for _ in range(n)) for n in (4_000, 40_000)]
    taken = []
    for text in [texts[0], *texts]:
        begin = time.monotonic()
        clean = pii.redacted(spark.createDataFrame([(text, 1, 2)], "text string, found int, gaps int")).first()
        taken.append(time.monotonic() - begin)
        assert clean.text == " ".join(["[ip]"] * len(text.split())) and (clean.found, clean.gaps) == (1, 2)
    assert taken[2] < 25 * taken[1]


def test_overlapping_spans_are_replaced_as_one(spark):
    rnd = random.Random(3)
    for _ in range(3):
        text = "".join(rnd.choices("abcd\u00e9f ", k=300))
        spans = sorted((a, a + rnd.randint(1, 9)) for a in (rnd.randrange(290) for _ in range(40)))
        want, at = "", 0
        for a, b in spans:
            want, at = want + text[at:max(a, at)] + "#" * max(0, b - max(a, at)), max(at, b)
        row = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start: int, end: int>>")
        got = row.select(pii.replaced(F.col("text"), F.col("spans"), lambda s, covered, fresh: F.repeat(F.lit("#"), fresh)))
        assert got.first()[0] == want + text[at:]


def test_trees_learn_which_candidates_count():
    rnd = random.Random(1)
    counts = []
    for _ in range(400):
        x = tuple(rnd.randint(0, 9) for _ in pii.FEATURES)
        counts.append((x, 5.0, 5.0 * (x[0] > 4 and x[3] > 2)))
    trees = pii.boost(counts)
    least = pii.threshold(counts, trees, 0.95)
    right = [(sum(pii._value(t, x) for t in trees) >= least) == (sure > 0) for x, _, sure in counts]
    assert np.mean(right) > 0.95


def test_remembered_parts_give_the_tokenizers_ids(monkeypatch):
    """Texts made up of letters, marks and signs that meet in every way."""
    monkeypatch.setattr(packing, "MAX_CACHED", 50)
    words = packing.WordTokens(packing.tokenizer_path())
    assert words.words.compute == words.word
    rnd = random.Random(3)
    parts = [*"abStR'\"<|>.,-!09 \n\xa0\x85\x01\x1f\x7f\u00df\u00e9\u00c9\u00d7\u00f7\u00aa\u00b2\u00b5\u0301\u0338\u0436\u03a3\u0130\u4e2d\u200b", "'s", "'LL",
             "<|endoftext|>"]
    for _ in range(20000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 9)))
        assert words.of(text) == words.whole(text), text


def test_packed_tokens_come_back_whole(docs, empty):
    path = packing.tokenizer_path()
    rows = packing.pack_documents(docs, path, step_tokens=1 << 13).toPandas()
    words = packing.WordTokens(path)
    assert all(words.of(t or "") == words.whole(t or "") for _, t in _texts()[:66])
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert (own.start == own.length.cumsum() - own.length).all() and own.length.sum() == own.doc_tokens.iloc[0]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
        assert own.length.sum() == own.context.iloc[0] <= 4096 and own.context.iloc[0].bit_count() == 1
    assert set(rows.doc_id) == {i for i, _ in _texts()}
    assert packing.pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("per_range", [7, 4000])
def test_edited_texts_and_fingerprints(docs, per_range):
    texts = [(i, t or "") for i, t in _texts()][::-1]
    got = {r.doc_id: r for r in fingerprints.with_half_replaced(docs, per_range).collect()}
    for k, (i, text) in enumerate(texts):
        after, half = texts[(k + 1) % len(texts)][1], len(text) // 2
        assert got[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    numbers = fingerprints.WordNumbers()
    a, b = (fingerprints.fingerprint(t, numbers) for t in (b"one two\nthree four\n", b"three four\none two"))
    assert fingerprints.likeness(a, b) == 1 and got[60].fingerprint == got[61].fingerprint == got[3].fingerprint


def test_frequent_words_of_long_texts_do_not_overflow():
    numbers = fingerprints.WordNumbers()
    a, b = (fingerprints.fingerprint(b"the " * n, numbers) for n in (100_000, 60_000))
    assert fingerprints.likeness(a, b) == pytest.approx(1 - 0.4 ** 2 / (1 + 0.6 ** 2))


def test_paragraphs_are_inserted_and_deleted_in_fingerprints(spark):
    numbers = fingerprints.WordNumbers()
    mark = lambda text: fingerprints.as_text(fingerprints.fingerprint(text.encode(), numbers))
    rows = [(mark("one two\nthree"), "four\nfive", "three", mark("five\none two\nfour")), (mark("one"), None, None, mark("one")),
            (mark("one"), None, "one", mark("")), (mark("one two"), "three", None, mark("one\ntwo three"))]
    table = spark.createDataFrame(rows, "mark string, inserted string, deleted string, expected string")
    edited = table.select(fingerprints.edited(F.col("mark"), F.col("inserted"), F.col("deleted")).alias("edited"), "expected")
    got = edited.select(fingerprints.same_paragraphs(F.col("edited"), F.col("expected")).alias("same"), (F.col("edited") == F.col("expected")).alias("equal"))
    assert sorted((r.same, r.equal) for r in got.collect()) == [(False, False), (True, True), (True, True), (True, True)]


def test_curve_visits_every_cell_by_single_steps(spark, docs):
    cells = spark.range(1 << 9).select(F.array(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int") for i in range(3)]).alias("x"))
    path = [r.x for r in cells.select("x", sharding.curve_index(F.col("x"), 3, 3).alias("at")).orderBy("at").collect()]
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:]))
    rows = sharding.hilbert_shards(docs, {"size": F.length("text")}, F.xxhash64("doc_id"), 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == len(_texts())
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_quotes_lead_to_the_messages_they_answer(spark):
    # Invented messages.
    rows = [(1, "a", "Shall we meet?\nThanks"), (2, "b", "> shall  we MEET?\nYes\nThanks"), (3, "a", "> > Shall we meet?\n> Yes\nGood"),
            (4, "c", "Another matter"), (5, "d", "> never written\nHm"), (6, "d", None), (7, "b", ">Good\n\nThanks")]
    got = quotations.conversations_from_quotes(spark.createDataFrame(rows, "message_id bigint, role string, text string"))
    assert {r.message_id: (r.parent_id, r.root_id, r.depth, r.text) for r in got.collect()} == {
        1: (None, 1, 0, "Shall we meet?\nThanks"), 2: (1, 1, 1, "Yes\nThanks"), 3: (2, 1, 2, "Good"),
        4: (None, 4, 0, "Another matter"), 5: (None, 5, 0, "Hm"), 6: (None, 6, 0, ""), 7: (3, 1, 3, "Thanks")}


@pytest.mark.parametrize("per_range", [3, 100_000])
def test_quotes_of_common_texts_stay_in_their_conversation(spark, monkeypatch, per_range):
    """Copies one after the other, and two conversations in turns that differ in their first message only."""
    monkeypatch.setattr(quotations, "ROWS_PER_RANGE", per_range)
    # Invented messages.
    copy = ["Shall we meet?\nThanks", "> Shall we meet?\n> Thanks\nYes\nThanks", "> > Shall we meet?\n> > Thanks\n> Yes\n> Thanks\nGood"]
    rows = [(10 * c + i, text) for c in range(1, 9) for i, text in enumerate(copy)]
    expected = {10 * c + i: 10 * c + i - 1 if i else None for c in range(1, 9) for i in range(3)}
    rows += [(100, "Tea?"), (101, "Coffee?"), (102, "> Tea?\nYes\nThanks"), (103, "> Coffee?\nYes\nThanks"),
             (104, "> > Tea?\n> Yes\n> Thanks\nFine"), (105, "> > Coffee?\n> Yes\nFine"), (106, "> > Tea?\n> Yes\nFine")]
    expected |= {100: None, 101: None, 102: 100, 103: 101, 104: 102, 105: 103, 106: 102}
    # Parts of a message whose longest line others have written since.
    rows += [(200, "At noon\nor later\nThis message is confidential"), (201, "Other\nThis message is confidential"),
             (202, "> At noon\n> This message is confidential\nFine")]
    expected |= {200: None, 201: None, 202: 200}
    messages = spark.createDataFrame([(i, "a", t) for i, t in rows], "message_id bigint, role string, text string")
    got = quotations.conversations_from_quotes(messages.repartition(3))
    assert {r.message_id: r.parent_id for r in got.collect()} == expected


def test_forest_tells_secrets_from_long_words(spark):
    # Invented credentials.
    rnd = random.Random(4)
    make = lambda: "".join(rnd.choices("0123456789abcdef", k=40))
    plain = lambda: "".join(rnd.choices(["house", "river", "stone", "light"], k=5))
    findings = [(make(), 'token = "' if i % 2 else "", '"', 1) for i in range(80)] + [(plain(), "the ", " is", 0) for i in range(80)]
    model = secrets.train_on(spark.createDataFrame(findings, "found string, before string, after string, secret int"))
    texts = [(1, f'key = "{make()}" done'), (2, f"see {plain()} now"), (3, None), (4, "")]
    got = {r.doc_id: r for r in secrets.scan(spark.createDataFrame(texts, "doc_id int, text string"), model).collect()}
    assert [len(got[i].secrets) for i in (1, 2, 3, 4)] == [1, 0, 0, 0] and got[2].n_candidates == 1


def test_copied_findings_leave_room_for_others_and_words_come_from_all_documents(spark, monkeypatch):
    # Invented credentials.
    findings = [("0123456789abcdef" * 2, f"{i}", "", 1) for i in range(300)] + [(f"{i:032x}", "", "", 1) for i in range(20)]
    seen = []
    monkeypatch.setattr(secrets, "train", lambda rows, language=None: seen.extend([rows, language]))
    docs = spark.createDataFrame([(1, "the river 0a1b2c3dxyzw4e5f6789"), (2, "a river xyzw"), (3, None)], "doc_id int, text string")
    secrets.train_on(spark.createDataFrame(findings, "found string, before string, after string, secret int"), 21, docs)
    assert len({r[0] for r in seen[0]}) == len(seen[0]) == 21
    assert seen[1].words == {b"river"} and seen[1].pairs[b"ri"] > seen[1].pairs[b"th"] and b"0a" not in seen[1].pairs


def test_gradients_match_small_changes():
    network, random_ = toxicity.Network(1), np.random.default_rng(0)
    x = random_.normal(size=(5, 3, toxicity.INPUTS)).astype(np.float32)
    there, label, weight = np.ones((5, 3), bool), np.array([1.0, 0, 1]), np.ones(3)

    def loss():
        states = np.concatenate([network.run(x @ network.p[f"in{s}"] + network.p[f"b{s}"], s) for s in (0, 1)], axis=2)
        chance = toxicity._sigmoid(network.pool(states, there)[0].astype(float))
        return -(label * np.log(chance) + (1 - label) * np.log(1 - chance)).mean()

    slopes = network.gradients(x, there, label, weight)
    for name, values in network.p.items():
        at = (0,) * values.ndim
        old = values[at]
        values[at] = old + 0.01
        up = loss()
        values[at] = old - 0.01
        assert slopes[name][at] == pytest.approx((up - loss()) / 0.02, abs=2e-3)
        values[at] = old


def test_toxicity_on_held_out_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    odd = F.col("doc_id") % 4 == 1
    scored = toxicity.with_toxicity(docs, toxicity.train_on(docs, labels.where(~odd))).select("doc.doc_id", "out.score")
    rows = scored.join(labels.where(odd), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean([[t > c for c in clean] for t in toxic]) > 0.8
    assert toxicity.with_toxicity(docs.limit(0), toxicity.train([])).count() == 0


def test_words_of_signs_only_do_not_stop_the_training():
    # Invented texts: a lone "-" stands in the clean ones only.
    rows = [(f"good morning - friend {i}", 0) for i in range(4)] + [(f"you awful creature {i}", 1) for i in range(4)]
    model = toxicity.train(rows)
    assert all(0 <= s <= 1 for s in model.scores([b"- -", b"", None, b"awful"], toxicity.WordRows(model.weights)))


def test_secret_scan_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    findings = spark.createDataFrame([], "found string, before string, after string, secret int")
    model = secrets.train_on(findings, docs=docs)
    assert secrets.scan(docs, model).count() == 0
    text = spark.createDataFrame([(1, "token = " + "a1B2c3D4" * 5)], "doc_id int, text string")
    assert secrets.scan(text, model).first().secrets == []
