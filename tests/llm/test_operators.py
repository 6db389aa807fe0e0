"""Each operator on small made-up rows, against a plain version of the same rule, and on odd rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm import caps, graph, language, packing, pieces, quality, records, repeats, revisits, rules, simhash, tokens

DOCS = "doc_id bigint, text string"
ODD = [None, "", " ", "\n\n", "a", "é" * 900, "same words here " * 400, "twice told tale " * 3, "twice told tale " * 3, "x  y   z\t"]


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(random, n):
    return " ".join("".join(random.choices("aeioulnrst", k=random.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, a passage in several documents, and odd rows, saved as a table is."""
    rnd, texts = random.Random(1), list(ODD)
    passage = words(rnd, 120)
    for _ in range(12):
        text = words(rnd, 150)
        texts += [text, text + " more", words(rnd, 20) + " " + passage + " " + words(rnd, 20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "\n\n")]
    frame = spark.createDataFrame(rows, DOCS)
    path = f"{spark.conf.get('spark.checkpoint.dir')}/operator-docs"
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def smallest_reachable(keys, near):
    label = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if near(keys[i], keys[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 5)]
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert graph.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprints_four_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 500, dtype=np.uint64)
    other = values.copy()
    for _ in range(simhash.MAX_BITS):
        other ^= np.uint64(1) << rng.integers(0, 64, len(values)).astype(np.uint64)
    own = [collections.defaultdict(set), collections.defaultdict(set)]
    for group, v in zip(own, (values, other)):
        for i, key in zip(*simhash.golay_keys(v)):
            group[i].add(key)
    assert all(own[0][i] & own[1][i] for i in range(len(values)))


def test_near_duplicates_equal_brute_force(docs):
    found = simhash.near_duplicates(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    prints = [int(r.fingerprint, 16) for r in found]
    assert [r.component_id for r in found] == smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= simhash.MAX_BITS)
    assert found[0].fingerprint == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in simhash.near_duplicates(docs).collect()})


def test_language_is_learned_by_family_and_held_out_texts_are_told_apart(spark):
    sounds = {"en": "the and with ship", "de": "und der schau ung", "fr": "les que eau tion", "es": "los para cion ado"}
    rnd = random.Random(3)
    rows = [(k, " ".join(rnd.choices(v.split(), k=30))) for k, v in sounds.items() for _ in range(30)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit(frame)
    assert set(model.languages) == {"germanic", "romance"}
    fresh = [(k, " ".join(rnd.choices(v.split(), k=12))) for k, v in sounds.items()] + [(language.UNDETERMINED, t) for t in (None, "", "12 !?")]
    judged = language.identify(spark.createDataFrame(fresh, "lang string, text string"), model).collect()
    assert all(r.language.lang_pred == r.lang and 0 <= r.language.score <= 1 for r in judged)
    assert language.identify(frame, language.fit(frame.limit(0))).first().language.lang_pred == language.UNDETERMINED


def test_every_labelled_text_shapes_the_language_model(spark):
    """The texts are made up."""
    rnd = random.Random(8)
    sounds = {"en": "the and with ship", "de": "und der schau ung"}
    rows = [(k, " ".join(rnd.choices(sounds[k].split(), k=40))) for k in rnd.choices(["en", "de"], [9, 1], k=5000)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit(frame)
    likeness = []
    for lang in sounds:
        x = np.array([language.features(t) for k, t in rows if k == lang])
        centre = x.mean(axis=0) / np.linalg.norm(x.mean(axis=0))
        assert np.allclose(model.centres[lang], centre, atol=1e-6)
        likeness += (x @ centre).tolist()
    least = np.quantile(likeness, language.FOREIGN_SHARE, method="lower")
    assert abs(language.least_likeness(frame, model) - least) <= 1.5 / language.LIKENESS_STEPS


def test_languages_that_were_never_trained_together_are_told_apart():
    centres = {k: language.features(t) for k, t in {"en": "the and with ship", "de": "und der schau ung"}.items()}
    duels = language.Duels.between(centres, {})
    assert [duels.winner(language.features(t))[0] for t in ("with the", "der schau")] == ["en", "de"]


def test_quality_is_learned_from_all_labels_in_parts(spark, monkeypatch):
    """The texts are made up."""
    many = spark.range(9000).selectExpr("id as doc_id", "concat('text ', id) as text", "cast(id % 2 as int) as quality")
    labelled = quality.labelled_documents(many, many.select("doc_id", "quality").union(many.selectExpr("doc_id", "0")))
    assert sorted(map(tuple, labelled.select("doc_id", "text", "quality").collect())) == sorted(map(tuple, many.collect()))
    monkeypatch.setattr(quality, "PART_ROWS", 500)
    frame = many.selectExpr("doc_id", "concat(text, if(quality = 1, ' and the end', ' !! buy !! now')) as text", "quality").where("doc_id < 2000")
    model = quality.fit(quality.labelled_documents(frame, frame.where("doc_id % 3 > 0").select("doc_id", "quality")))
    assert all((r.score >= quality.GOOD) == (r.quality == 1) for r in quality.score(frame.where("doc_id % 3 = 0"), model).collect())


def test_quality_is_learned_from_labels(spark):
    rnd = random.Random(4)
    good = [(i, words(rnd, 40) + " and the end", 1) for i in range(60)]
    bad = [(100 + i, words(rnd, 40).replace(" ", "!! "), 0) for i in range(60)]
    frame = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    model = quality.fit(quality.labelled_documents(frame, frame.where("doc_id % 3 > 0").select("doc_id", "quality")))
    scored = quality.score(frame.where("doc_id % 3 = 0"), model).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored)
    odd = quality.score(spark.createDataFrame([(t,) for t in ODD], "text string"), quality.fit(frame.limit(0))).collect()
    assert {r.score for r in odd} == {0.5}


def test_repeated_strings_equal_brute_force(docs):
    texts = [(r.text or "").encode() for r in docs.collect()]
    size = repeats.REPEATED_BYTES
    times = collections.Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    expected = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if times[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        expected.append((len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone) if not g)))
    found = [tuple(r.repeats) for r in repeats.remove_repeats(docs).collect()]
    key = lambda r: (r[0], r[1], r[2], bytes(r[3]))
    assert sorted(map(key, found)) == sorted(expected) and any(r[1] for r in expected)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_large_classes_of_repeats_equal_small_ones(monkeypatch):
    rnd = random.Random(5)
    size = repeats.Lengths.of(400)
    base = bytes(rnd.choices(b"abcd", k=size.starts - 1 + size.window))
    members = []
    for i in range(12):
        text = bytearray(base)
        text[rnd.choice([*range(250), *range(450, 690)])] = 65 + i
        members.append((bytes(text[size.starts - 1 :]), bytes(text[: size.starts - 1]), i, 0, True))
    members.sort()
    shared = [0, *(repeats.common_prefix(a[0], b[0]) for a, b in zip(members, members[1:]))]
    pairwise = repeats.reaches(members, shared, size)
    monkeypatch.setattr(repeats, "PAIRWISE", 0)
    assert repeats.reaches(members, shared, size) == pairwise


def test_texts_around_a_common_passage_are_not_gathered(docs, monkeypatch):
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "", *r.repeats)
    expected = sorted(map(key, repeats.remove_repeats(docs).collect()))

    def gathered(size):
        def merge(table):
            raise AssertionError("suffixes of a common passage met in one task")

        return merge

    monkeypatch.setattr(repeats, "COMMON", 1)
    monkeypatch.setattr(repeats, "_merge_bucket", gathered)
    assert sorted(map(key, repeats.remove_repeats(docs).collect())) == expected


def test_merged_runs_are_sorted_with_true_prefixes():
    rnd = random.Random(6)
    entries = [(bytes(rnd.choices(b"ab", k=rnd.randint(0, 12))), b"", i, i, True) for i in range(300)]
    runs = [repeats.decoded(repeats.front_coded(sorted(entries[i::7]))) for i in range(7)]
    out = list(repeats.merged(runs))
    assert [e[0] for _, e in out] == sorted(e[0] for e in entries)
    assert all(n == repeats.common_prefix(a[0], b[0]) for (_, a), (n, b) in zip(out, out[1:]))


def test_rule_counts_equal_plain_python(docs):
    for r in rules.judge(docs).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(found, found[1:], found[2:]))
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(found), len(repeated), len(lines) - len(set(lines)))
        assert r.kept is False if r.base_failed else r.kept is not None


@pytest.mark.parametrize("name", [packing.WORD_VOCABULARY, records.BYTE_VOCABULARY])
def test_ids_equal_the_tokenizer_library(name):
    import pyarrow as pa

    path = vocabulary_file(name)
    library = Tokenizer.from_file(path)
    parts = ["<|startoftext|>", "<|EndOfText|>", " ", "  ", "\n", " ", "　", "a", "ß", "é", "Σ", "İ", "½", "'s", "don't", "<|endoftext|>", "漢字", "\0", "The"]
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(2000)]
    texts += ["<|endoftext|>", "<|endoftext|> a", "a <|endoftext|>", "a<|endoftext|><|endoftext|> b", "a", ""]
    ids, edges = tokens.vocabulary(tokens.read_file(path)).ids(pa.array([t.encode() for t in texts], "binary"))
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_equal_the_library(docs):
    path = vocabulary_file(pieces.PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [(i := model.encode(r.text or ""), model.decode(i)) for r in docs.collect()]
    assert sorted((r.ids, r.decoded) for r in pieces.encode_decode(docs, path).collect()) == sorted(expected)


def test_packing_places_every_id_once(docs):
    packed = packing.pack_documents(docs, vocabulary_file(packing.WORD_VOCABULARY)).collect()
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert sum(r.doc_tokens for r in packed if r.start == 0) == sum(r.length for r in packed)
    assert packing.pack_documents(docs.limit(0), vocabulary_file(packing.WORD_VOCABULARY)).count() == 0


def test_cutting_plan_meets_demand_with_little_waste():
    rng = np.random.default_rng(8)
    sizes, demand = np.unique(rng.integers(1, 257, 20000), return_counts=True)
    plan = packing.cutting_plan(sizes, demand, 256)
    assert (sum(n * p for n, p in plan) == demand).all() and all(p @ sizes <= 256 for _, p in plan)
    assert sum(n for n, _ in plan) <= 1.02 * np.ceil(sizes @ demand / 256)


def test_records_come_back_in_order_and_damage_is_seen(docs, scratch_dir):
    path = vocabulary_file(records.BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    manifest = records.write_records(docs, scratch_dir, path)
    back = sorted(records.read_records(manifest, "doc_id", "bigint").collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    expected = [np.array([*library.encode(r.text or "", add_special_tokens=False).ids, records.END_ID], "<u4").tobytes() for r in rows]
    assert [(r.doc_id, bytes(r.ids)) for r in back] == [(r.doc_id, e) for r, e in zip(rows, expected)]
    assert [r.start for r in back] == np.cumsum([0, *(len(e) // 4 for e in expected)])[:-1].tolist()
    file = manifest.first().path
    data = bytearray(open(file, "rb").read())
    data[15] ^= 1
    open(file, "wb").write(data)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(manifest, "doc_id", "bigint").collect()


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(40, 24))
    vectors = [*base, *(base[:25] + 0.05 * rng.normal(size=(25, 24))), base[0], 3 * base[1]]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in caps.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= caps.MIN_COSINE
    assert [found[i].n_links for i in range(len(vectors))] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == smallest_reachable(range(len(vectors)), lambda i, j: near[i, j])
    assert all(found[100 + i].n_links == 0 and found[100 + i].kept for i in range(len(odd)))


def test_pairs_just_above_the_least_cosine_are_found(spark):
    rnd = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(rnd.normal(size=(3000, 64))), rnd.normal(size=(3000, 64))
    other = unit(other - (one * other).sum(1, keepdims=True) * one)
    cosine = rnd.uniform(0.95001, 0.955, (3000, 1))
    vectors = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * other])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in caps.linked_vectors(rows).collect()}
    assert found == {i: (1, i % 3000) for i in range(6000)}


def test_revisits_take_the_latest_earlier_response(spark):
    t = lambda day, hour=0: f"2026-01-{day:02d} {hour:02d}:00:00"
    rows = [
        (1, "response", "HTTP://Shop.example:80", t(1), {"etag": '"a"', "server": "x", "date": "1"}, "old"),
        (2, "response", "http://shop.example/", t(3, 1), {"etag": '"b"', "server": "x", "date": "3"}, "new"),
        (3, "revisit", "http://shop.example/#top", t(2), {"etag": 'W/"a"', "server": "y", "date": "2"}, None),
        (4, "revisit", "http://shop.example/", t(3, 2), {"etag": '"a"'}, None),
        (5, "revisit", "http://shop.example/", t(9), {"date": "9"}, None),
        (6, "revisit", "http://shop.example/", t(1), {"etag": '"a"'}, None),
        (7, "revisit", None, None, None, None),
    ]
    schema = "record_id bigint, kind string, url string, captured string, headers map<string,string>, body string"
    records_ = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp(captured) as at").drop("captured").withColumnRenamed("at", "captured")
    found = {r.record_id: r for r in revisits.resolve_revisits(records_).collect()}
    assert {k: (r.response_id, r.outcome, r.body) for k, r in found.items()} == {
        3: (1, "resolved", "old"), 4: (2, "changed", None), 5: (2, "unconfirmed", None), 6: (None, "missing", None), 7: (None, "missing", None),
    }
    assert found[3].headers == {"etag": 'W/"a"', "server": "x", "date": "2"}
