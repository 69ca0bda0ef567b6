"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on rows made up here."""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
import tiktoken

from sponsorpulse.llm import bpe, exact_dedup, language_id, line_dedup, mixing, near_dedup, order_minhash, passage_dedup, quality, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, row string, id long"


def prose(rnd: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, ties, copies, and columns named like internal ones."""
    rnd = random.Random(1)
    base = [prose(rnd, rnd.choice([3, 60, 200])) for _ in range(40)]
    texts = [*base, *base[:6], base[7] + " ", "  " + base[8], None, "", " \n", "x", prose(rnd, 9000), "x" * 3000]
    texts += [base[1] + " more", base[4].upper()]
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], "r", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping_by_hand(docs, empty):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    groups: dict[str, list[int]] = {}
    for i, text in rows.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    best = {k: min(v, key=lambda i: (-len(rows[i]), i)) for k, v in groups.items()}
    for r in exact_dedup.find_copies(docs).collect():
        key = re.sub(r"[\x20\x09-\x0D]", "", rows[r.doc_id])
        assert (r.keep_id, r.group_size, r.kept) == (best[key], len(groups[key]), best[key] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(best.values())
    assert exact_dedup.find_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def near_classes(rows: dict[int, str]) -> dict[int, int]:
    """The smallest id that each text is linked to, by comparing all pairs."""
    sets = {i: set(near_dedup.numbered_shingles(w).tolist()) for i, w in zip(rows, near_dedup.word_hashes([*rows.values()]))}
    links = [(a, b) for a in rows for b in rows if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    name, before = {i: i for i in rows}, None
    while name != before:
        before = dict(name)
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_near_copies_match_all_pairs(docs, empty):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.class_id for r in near_dedup.find_near_copies(docs).collect()} == near_classes(rows)
    assert near_dedup.find_near_copies(empty).count() == 0


def test_near_copies_link_a_large_group_of_edited_texts(spark):
    rnd = random.Random(3)
    words = prose(rnd, 150).split()
    rows = {0: prose(rnd, 150)}
    for i in range(1, 80):
        edited = list(words)
        for at in rnd.sample(range(150), rnd.randint(0, 8)):
            edited[at] = f"edit{i}"
        rows[i] = " ".join(edited)
    expected = near_classes(rows)
    assert 2 < len(set(expected.values())) < 60  # some edits go too far, most do not
    table = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.find_near_copies(table).collect()} == expected


def test_every_two_texts_of_a_large_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_SHINGLES", 1 << 10)  # so that the bucket is compared in several parts
    rnd = random.Random(8)
    rows = {i: prose(rnd, 100) for i in range(40)}
    rows |= {9: rows[5] + " more", 31: rows[30] + " more", 32: rows[30] + " again"}
    table = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    found = near_dedup._classes(table.withColumnRenamed("doc_id", "key"), table.selectExpr("doc_id AS key", "array(1L) AS bands"), 0.8)
    assert {r.id: r.component for r in found.collect()} == {**{i: i for i in rows}, 9: 5, 31: 30, 32: 30}


def test_texts_with_long_words_are_copies_only_if_they_are_alike(spark):
    rnd = random.Random(4)
    long = "".join(rnd.choices("abcdefgh", k=400))
    texts = ["a" * 70 + "12345", "a" * 70 + "54321", long, long[:200] + long[200:][::-1], long]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.find_near_copies(table).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 2}


def test_near_copies_without_an_id_or_with_a_repeated_one(spark):
    rnd = random.Random(9)
    a, b, c, d = (prose(rnd, 100) for _ in range(4))
    rows = [(None, a), (3, a), (4, a + " more"), (None, b), (None, b + " more"), (7, c), (7, d), (7, d), (8, d + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in near_dedup.drop_near_copies(table).collect()]
    assert len(left) == 4 and {(3, a), (7, c), (7, d)} < {*left}
    assert {*left} - {(3, a), (7, c), (7, d)} < {(None, b), (None, b + " more")}
    found = near_dedup.find_near_copies(table).collect()
    assert len(found) == len(rows) and {(r.doc_id, r.class_id) for r in found} == {(None, 3), (3, 3), (4, 3), (None, None), (7, 7), (8, 7)}


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix_rates(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    assert len(rows) == len(sources) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in {*sources.values()}:
        own = [r for r in rows if sources[r.doc_id] == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        # Whole documents cannot come closer than half of one that outweighs the rest of its source.
        largest = max(r["size"] for r in own)
        near = largest / 2 if largest > own[0].source_size / 2 else 0.05 * own[0].target + 10
        assert abs(sum(r.taken for r in own) - own[0].target) <= near
    assert mixing.mix_rates(empty).count() == mixing.mix(empty).count() == 0


def test_boilerplate_lines_go_and_content_stays(spark):
    pages = [(i, f"http://a.org/{i}", f"<nav><a>Home</a></nav><!-- x --><p>Text <b>{i}</b> &amp; more</p>", 1) for i in range(20)]
    pages += [(50, None, "<p>Home</p>", 1), (51, "http://b.org", None, 1), (52, "http://b.org/x", "<p>Home", 1)]
    found = {r.page_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string, lines int")).collect()}
    assert found == {**{i: f"Text {i} & more" for i in range(20)}, 50: "Home", 51: "", 52: "Home"}


def test_long_tables_entities_and_small_sites(spark):
    cells = "<tr>" + "<td></td>\n" * 100_000 + "</tr>"
    pages = [(i, "http://small.org", f"<p>Menu</p>{cells}<p>Caf&eacute; &#8217;{i}&nbsp;</p>") for i in range(3)]
    pages += [(10 + i, "http://pair.org", "<p>Menu</p>") for i in range(2)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "Café ’0", 1: "Café ’1", 2: "Café ’2", 10: "Menu", 11: "Menu"}
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_boilerplate_matches_counting_by_hand(spark):
    rnd = random.Random(6)
    pages = [(i, f"http://site{i % 7 if i < 90 else 7 + i % 4}.org/{i}", [f"line {rnd.randint(0, 3 + rnd.randint(0, 60))}" for _ in range(9)]) for i in range(100)]
    sites: dict[str, list[list[str]]] = {}
    for _, url, lines in pages:
        sites.setdefault(url.split("/")[2], []).append(lines)

    def repeated(line: str, site: list[list[str]]) -> bool:
        n = sum(line in lines for lines in site)
        return n > len(site) / 10 and (n >= 5 or n == len(site) >= 3)

    table = spark.createDataFrame([(i, url, "".join(f"<p>{x}</p>" for x in lines)) for i, url, lines in pages], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in line_dedup.drop_boilerplate(table).collect()}
    assert found == {i: "\n".join(x for x in lines if not repeated(x, sites[url.split("/")[2]])) for i, url, lines in pages}


def test_tokens_equal_the_reference_encoder_and_decode(docs, empty):
    path = bpe.vocabulary_path()
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    rnd = random.Random(2)
    odd = ["".join(rnd.choices("'' stmdrevlla1!\n\t é中😀", k=rnd.randint(0, 12))) for _ in range(3000)]
    ids = [np.frombuffer(x, np.int32).tolist() for x in bpe.Encoder(bpe.load_ranks(path))(odd)]
    assert ids == [known.encode_ordinary(t) for t in odd]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    tokens = bpe.encode(docs, path)
    assert all(r.ids == known.encode_ordinary(texts[r.doc_id]) for r in tokens.collect())
    assert all(bytes(r.decoded) == texts[r.doc_id].encode() for r in bpe.decode(tokens, path).collect())
    assert bpe.encode(empty, path).count() == 0


def test_fingerprints_follow_edits_and_order(docs, empty):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    rows = order_minhash.compare_with_edits(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[: len(text) - half] + texts[following[r.doc_id]][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == order_minhash.likeness(*map(order_minhash.fingerprint, (text, edited)))
        assert r.near_next == order_minhash.likeness(*map(order_minhash.fingerprint, (text, texts[following[r.doc_id]])))
    a, b = prose(random.Random(3), 300), prose(random.Random(4), 300)
    print_of = order_minhash.fingerprint
    assert order_minhash.likeness(print_of(a + b), print_of(a + b)) == 1
    assert order_minhash.likeness(print_of(a + b), print_of(b + a)) < 0.9
    assert order_minhash.compare_with_edits(empty).count() == 0


@pytest.mark.parametrize("spread", ["all 64 bits", "one far away"])
def test_documents_follow_each_other_whatever_their_ids(spark, spread):
    rnd = random.Random(7)
    ids = [rnd.randint(-(2**63), 2**63 - 1) for _ in range(300)] if spread == "all 64 bits" else [*range(299), 10**15]
    rows = {i: prose(rnd, 12) for i in ids} | {-(2**63): "lowest", 2**63 - 1: "highest"}
    repeated = [(ids[0], "repeated"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([*rows.items(), *repeated], "doc_id long, text string")
    found = [r for r in order_minhash.compare_with_edits(docs).collect()]
    assert len(found) == len(rows) + 3 and sum(r.doc_id is None for r in found) == 2
    order = sorted(rows, reverse=True)
    following, digests = dict(zip(order, order[1:])), {r.doc_id: r.edited_sha256 for r in found}
    for i in order[:-1]:
        if ids[0] not in (i, following[i]):
            half = len(rows[i]) // 2
            edited = rows[i][: len(rows[i]) - half] + rows[following[i]][:half]
            assert digests[i] == hashlib.sha256(edited.encode()).hexdigest()
    slices = order_minhash._slices(docs.selectExpr("doc_id AS id"), 16)[1]
    assert len(slices) >= 15


def test_passages_shared_by_documents_are_found(spark, empty):
    rnd = random.Random(5)
    rows = []
    for i in range(60):
        passage = prose(rnd, 80)
        rows += [(2 * i, f"{prose(rnd, 50)} {passage} {prose(rnd, 40)}"), (2 * i + 1, f"{prose(rnd, 9)} {passage} {prose(rnd, 90)}")]
    rows += [(1000 + i, prose(rnd, 200)) for i in range(50)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.seen_in, r.doc_id) for r in passage_dedup.find_repeats(docs).collect()}
    assert found <= {(2 * i, 2 * i + 1) for i in range(60)} and len(found) >= 58
    left = {r.doc_id: r.text for r in passage_dedup.drop_repeats(docs).collect()}
    assert len(left) == len(rows) and left[2000] is None and len(left[1]) < len(rows[1][1]) - 300 and left[0] == rows[0][1]
    assert passage_dedup.find_repeats(empty).count() == 0


def test_language_and_quality_on_held_out_rows(spark, empty):
    rnd = random.Random(6)
    rows = [(i, prose(rnd, rnd.randint(5, 80), "abcdefgh" if i % 2 else "hijklmno"), "ab"[i % 2]) for i in range(400)] + [(900, None, None), (901, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [r for r in language_id.predict_languages(docs).collect()]
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 402 and held and np.mean([r.lang_pred == "ab"[r.doc_id % 2] for r in held]) > 0.97
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    junk = lambda i: " ".join(word for word in prose(rnd, 8).split() for _ in range(9)) if i % 2 == 0 else prose(rnd, 70)
    texts = spark.createDataFrame([(i, junk(i)) for i in range(900)] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, quality int")
    scored = quality.predict_quality(texts, labels).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in scored if r.held_out and r.doc_id < 900]) > 0.95
    assert language_id.predict_languages(empty).count() == quality.predict_quality(empty, labels).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 90_000
    pages = [(1, "http://a/ b", "x"), (2, None, "x"), (3, "u", None), (4, "u", long), (5, "u", long), (6, "u", "\r\n\r\nWARC/1.1\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    records = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").rglob("*.gz"))
    assert records.count(b"\r\nWARC-Profile: " + warc.SAME_PAYLOAD.encode()) == records.count(b"\r\nWARC-Type: revisit") == 2
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].intact) == (len(payload), True)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].refers_to == {2: 1, 5: 4}.get(i) and (i in (2, 5) or bytes(found[i].payload) == payload)


def test_pair_ranks_take_memory_by_the_number_of_pairs():
    ranks = {bytes([b]): b for b in range(256)} | {bytes([a, b]): 256 + 64 * a + b for a in range(64) for b in range(64)}
    pairs = bpe.PairRanks(ranks)
    left, right = np.divmod(np.arange(65 * 65), 65)
    expected = [ranks.get(bytes([a, b]), pairs.none) for a, b in zip(left.tolist(), right.tolist())]
    assert pairs(left, right).tolist() == expected
    assert sum(known.nbytes + values.nbytes for known, values in pairs.tables) < 200 * 64 * 64
