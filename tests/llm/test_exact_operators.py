"""Corpus operators whose results are exact, against brute-force versions and round trips on small rows."""

import base64
import gzip
import hashlib
import io
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plumetrace.llm import bpe, components, decontamination, fingerprints, private_data, repeats, simhash, url_filter, warc
from plumetrace.llm.storage import new_folder


def made_up_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


# Made up for the tests: null, empty, short, repeated and accented texts.
TEXTS = [None, "", "one", "...", made_up_words(1, 90), made_up_words(1, 90), "É " + made_up_words(1, 60), made_up_words(2, 30) + "\n" +
         made_up_words(1, 50), "ha " * 300, made_up_words(3, 40) * 2, "ÉTÉ 日本 Été " * 30]


@pytest.fixture
def documents(spark):
    rows = [(i, t, i, "a", "b") for i, t in enumerate(TEXTS)] + [(None, TEXTS[4], 0, "a", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, text_key long, key string, words string")


def save(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages_equal_brute_force(spark, tmp_path, documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_REGIONS", 1)  # so that shards must compare their strings
    save(documents.select("doc_id", "text"), tmp_path, "documents")
    size, texts = repeats.LENGTH, [(i, (t or "").encode()) for i, t, *_ in documents.collect()]
    strings = Counter(t[k:k + size] for _, t in texts for k in range(len(t) - size + 1))
    want = set()
    for i, t in texts:
        gone = {j for k in range(len(t) - size + 1) if strings[t[k:k + size]] > 1 for j in range(k, k + size)}
        want.add((i, len(t), len(gone), sum(j - 1 not in gone for j in gone), digest(bytes(b for j, b in enumerate(t) if j not in gone))))
    assert {tuple(r) for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()} == want


def test_suffixes_and_common_prefixes_equal_a_plain_sort():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choices(range(rng.randint(1, 3)), k=rng.randint(1, 60))) * rng.choice([1, 2, 9])
        want = sorted(range(len(data)), key=lambda i: data[i:])
        given = np.frombuffer(data, dtype=np.uint8)
        order = repeats.suffix_array(given)
        assert order.tolist() == want
        shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:])]
        assert repeats.common_prefixes(given, order)[order].tolist() == [0, *(min(n, repeats.LENGTH) for n in shared)]


def test_merged_shards_find_what_they_share():
    rng = random.Random(2)
    shards = [np.array(sorted(rng.sample(range(60), rng.randint(0, 12))), dtype=int).astype("S16") for _ in range(9)]
    shards = [np.sort(shard) for shard in shards]
    times = Counter(d for shard in shards for d in shard)
    assert [met.tolist() for met in repeats.met_in_other_shards(shards)] == [[times[d] > 1 for d in shard] for shard in shards]


def test_copies_send_each_region_once(spark, monkeypatch):
    compare = repeats._compare

    def compare_once(batches):
        batches = list(batches)
        regions = [r for batch in batches for r in zip(batch["anchor"], batch["region"])]
        assert len(regions) == len(set(regions))
        yield from compare(iter(batches))

    monkeypatch.setattr(repeats, "_compare", compare_once)
    a, b = made_up_words(1, 90), made_up_words(4, 20) + " " + made_up_words(1, 90)
    rows = spark.createDataFrame([(a,)] * 50 + [(b,)], "text string").repartition(5)
    assert repeats.repeated_spans(repeats._with_keys(rows)).count() == 2


def test_contamination_equals_brute_force(spark, tmp_path, documents):
    items = [(0, " ".join(TEXTS[4].split()[20:40])), (1, TEXTS[4].upper()), (2, None), (3, "!"), (4, "ha HA"), (5, "été"), (None, "one")]
    save(documents.select("doc_id", "text"), tmp_path, "documents")
    save(spark.createDataFrame(items, "item_id long, text string"), tmp_path, "benchmark")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    want = set()
    for i, t, *_ in documents.collect():
        own, hit, found = words(t), set(), set()
        for item, passage in items:
            passage = words(passage)
            for k in range(max(1, len(passage) - 12) if passage else 0):
                window = passage[k:k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        want.add((i, len(own), len(hit), len(found), digest(",".join(sorted(found)).encode()), bool(hit) and 20 * len(hit) >= len(own)))
    assert {tuple(r) for r in decontamination.contamination_report(spark, str(tmp_path)).collect()} == want
    kept = decontamination.without_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, *_, bad in want if not bad}


def test_contamination_without_items(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_contaminated(documents, none).count() == documents.count()


def test_surrogates_are_consistent_and_different(spark):
    # All names, numbers and passwords are made up for the test.
    texts = ["Mail JOHN.Doe@mail8.example.com or john.doe@mail8.example.com, +1 (988) 555-2485 or 988-555-2485.",
             "Dr. Anna Smith and Mr. Smith, card 4041894974608795, from 10.2.33.4, not 4041894974608796.",
             "password=e3b3ed3cc8548923d6", None, "", "Clean Text. Version 2.0. The End."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("value", F.lit("own"))
    out = private_data.with_surrogates(rows, "key", count="found")
    assert out.columns == ["doc_id", "text", "value", "found"]
    new = {r.doc_id: r.text for r in out.collect()}
    assert [new[i] for i in (3, 4, 5)] == texts[3:]
    first, second = re.findall(r"\S+@\S+\.com", new[0])
    assert first.lower() == second and first != second and first.split(".")[0].isupper()
    long, short = re.search(r"\+1 \((\d{3})\) (\d{3}-\d{4}) or (\S+)\.", new[0]).group(1, 2), new[0].split(" or ")[-1][:-1]
    assert "-".join(long) == short != "988-555-2485"
    names = re.match(r"Dr\. (\w+) (\w+) and Mr\. (\w+), card (\d{16}), from ([\d.]+), not 4041894974608796", new[1])
    assert names[2] == names[3] != "Smith" and names[1] in private_data.GIVEN_NAMES[0].split() and names[1] != "Anna"
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(names[4]))).first()[0] and names[4] != "4041894974608795"
    assert new[2].startswith("password=") and new[2] != texts[2] and len(new[2]) == len(texts[2])


def test_surrogates_without_a_key_differ_from_run_to_run(spark):
    # A made-up address.
    rows = spark.createDataFrame([("write to anna.smith@mail.example.org",)], "text string")
    draw = lambda: private_data.with_surrogates(rows).first().text
    assert draw() != draw() and "anna" not in draw()
    spark.conf.set(private_data.KEY_SETTING, "of the session")
    try:
        assert draw() == draw() == private_data.with_surrogates(rows, "of the session").first().text
    finally:
        spark.conf.unset(private_data.KEY_SETTING)


def test_compact_phone_numbers_are_replaced(spark):
    # All numbers are made up for the test.
    texts = ["Call +4915112345678, +49 151 12345678 or +49 (151) 1234-5678.", "Call +8613812345678 or +353861234567.", "Call +19885552485 or 988-555-2485."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in private_data.with_surrogates(rows, "key").orderBy("doc_id").collect()]
    numbers = [[re.sub(r"\D", "", n) for n in re.findall(r"\+?[\d(][\d ()-]+\d", t)] for t in new]
    old = [[re.sub(r"\D", "", n) for n in re.findall(r"\+?[\d(][\d ()-]+\d", t)] for t in texts]
    assert not {n for found in numbers for n in found} & {n for found in old for n in found}
    assert len(set(numbers[0])) == 1 and numbers[0][0].startswith("49") and numbers[2][0] == "1" + numbers[2][1]
    assert numbers[1][0].startswith("86") and numbers[1][1].startswith("353")


def test_whole_names_are_replaced_wherever_they_stand(spark):
    # All sentences are made up for the test.
    texts = ["John Fitzgerald Kennedy spoke. Kennedy's brother and KENNEDY left. John stayed.", "John F. Kennedy and J. Kennedy met.",
             "Smith came. Dr. Anna Smith saw a smith; Smith, not Smithson, and Prof. Dr. J.R. van der Berg-Lund. Berg-Lund left.",
             "Smith and Kennedy are not named in full here.", "Mary Brown In The News. The end In brief.",
             "Mary " + "Longname " * 5000 + "ends."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in private_data.with_surrogates(rows, "key").orderBy("doc_id").collect()]
    first = re.fullmatch(r"(\w+) (\w{10}) (\w{7}) spoke\. (\w+)'s brother and ([A-Z]+) left\. (\w+) stayed\.", new[0])
    assert first[3] == first[4] == first[5].capitalize() != "Kennedy" and first[1] == first[6] != "John" and first[2] != "Fitzgerald"
    second = re.fullmatch(r"(\w+) ([A-Z])\. (\w+) and J\. (\w+) met\.", new[1])
    assert second[1] == first[1] and second[2] != "F" and second[3] == second[4] == first[3]
    third = re.fullmatch(r"(\w+) came\. Dr\. (\w+) (\w+) saw a smith; (\w+), not Smithson, and "
                         r"Prof\. Dr\. ([A-Z])\.([A-Z])\. van der (\w+-\w+)\. (\w+-\w+) left\.", new[2])
    assert third[1] == third[3] == third[4] != "Smith" and third[2] != "Anna" and third[7] == third[8] != "Berg-Lund"
    assert new[3] == texts[3] and new[4].endswith(" In The News. The end In brief.") and "Brown" not in new[4]
    assert "Longname" not in new[5] and len(new[5].split()) == 5002


def test_surrogates_of_a_crowded_format_differ(spark):
    who = spark.range(60).selectExpr("concat(chr(97 + id % 20), chr(97 + id div 20)) who")  # many of the values that such names have
    drawn = private_data.different_surrogates(who, "key").collect()
    assert len({r.name for r in drawn}) == who.count()
    assert not {r.name for r in drawn} & {r.who for r in drawn}


def test_surrogates_of_a_full_format_differ(spark):
    # Made up for the test: every name of a consonant and a vowel, so that no surrogate of that length is free.
    names = [a + b for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    rows = spark.createDataFrame([(f"Mr. {name}",) for name in names], "text string")
    new = [r.text.removeprefix("Mr. ") for r in private_data.with_surrogates(rows, "key").collect()]
    assert len(set(new)) == len(names) and not set(new) & set(names)


def naive_simhash(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_equals_naive_version():
    assert [simhash.simhash(t) for t in TEXTS] == [naive_simhash(t) for t in TEXTS]


@pytest.mark.parametrize("size", [1, 8, 9, 64, 65, 300, 1000])
def test_gray_index_connects_all_near_values(size):
    rng = random.Random(size)
    values = set()
    while len(values) < size:  # clusters of different density, and chains between their members
        base = rng.getrandbits(64) if rng.random() < 0.1 or not values else rng.choice(sorted(values))
        values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    index = simhash.GrayIndex(np.array(sorted(values), dtype=np.uint64))
    near = np.bitwise_count(index.values[:, None] ^ index.values[None, :]) <= 3
    want = np.arange(size)
    while not np.array_equal(lower := np.where(near, want, size).min(axis=1), want):
        want = lower
    assert index.connect(3).tolist() == want.tolist()


def test_near_fingerprints_are_linked(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:  # chains and clusters of near copies
        for _ in range(rng.randint(0, 6)):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.append(v)
    values = sorted(set(values))
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "id long, fingerprint long")
    found = {r.high: r.low for r in components.components(simhash.fingerprint_links(rows)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == root


def test_one_near_copy_stays(spark, documents):
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    prints = [naive_simhash(t) for t in TEXTS]
    near = [min(j for j, other in enumerate(prints) if (own ^ other).bit_count() <= 3) for own in prints]  # no chains among these
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(near))
    assert kept.filter("doc_id IS NULL").count() == 1


def test_rows_with_a_repeated_doc_id_are_judged_by_their_texts(spark):
    # Row "copy" repeats document 1 under the doc_id of another text; document 1 itself is delivered twice.
    rows = [(1, made_up_words(1, 90)), (1, made_up_words(1, 90)), (2, made_up_words(1, 90)), (2, made_up_words(9, 90)), (3, None), (3, None), (4, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, rows[0][1]), (2, rows[3][1]), (3, None)]


@pytest.mark.parametrize("space", [" ", "\n", "\r\n \t", "\u00a0 "])
@pytest.mark.parametrize("end", ["", "word", "!"])
def test_long_white_space_is_encoded_as_by_the_plain_tokenizer(space, end, monkeypatch):
    encoding = bpe.load_encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb").read())
    text = f"a{space * 6000}b {space * 9000}{end}"
    assert np.frombuffer(bpe.encode_text(encoding, text), "<u4").tolist() == encoding.encode_ordinary(text)
    longer = space * 2_000_000 + end  # more than the plain tokenizer can take
    assert bpe.decode_ids(encoding, bpe.encode_text(encoding, longer)) == longer.encode()


def test_tokens_decode_to_the_text(spark, documents):
    rows = bpe.tokenized(spark, documents).collect()
    assert all(r.is_exact for r in rows) and len(rows) == documents.count()
    encoding = bpe.load_encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb").read())
    for text in filter(None, TEXTS):
        whole = [i for part in bpe.safe_parts(text, 50) for i in encoding.encode_ordinary(part)]
        assert whole == encoding.encode_ordinary(text)


def test_archives_give_pages_back(spark):
    # Page 5 occurs twice with different content.
    pages = [(1, "http://a.example/é", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "y\r\n\r\nz" * 9000), (5, "u", "<p>x</p>")]
    rows = warc.with_first_copy(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = warc.read_archives(warc.write_archives(rows, new_folder(spark, "test"))).collect()
    got = {(int(r.record_id), r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload), r.payload_bytes) for r in found}
    long = pages[4][2].encode()
    assert len(found) == 6 and got == {
        (1, "response", None, b"<p>x</p>", 8), (2, "revisit", "1", None, 8), (3, "response", None, b"", 0), (4, "revisit", "3", None, 0),
        (5, "response", None, long, len(long)), (5, "revisit", "1", None, 8)}
    assert {r.payload_digest for r in found if r.payload_bytes == 8} == {base64.b32encode(hashlib.sha1(b"<p>x</p>").digest()).decode()}


def test_damaged_archive_is_refused():
    record = warc.record_bytes("1", "u", b"payload", None)
    damaged = gzip.compress(gzip.decompress(record).replace(b"payload\r\n", b"paYload\r\n"))  # corrupted for the test
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 2))] == [b"payload"] * 2
    for archive in (damaged, gzip.compress(gzip.decompress(record)[:-9])):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(archive)))


def test_urls_are_judged_by_rules_and_terms(spark):
    cases = {"http://Sub.Example.COM/en/1?x": ("sub.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://a.com/casino": ("a.com", "/casino", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"),
             "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"), "http://a.org/casino": ("a.org", "/casino", None, "block"),
             "http://a.org/casinos": ("a.org", "/casinos", None, "block"),
             "http://a.org/casinova": ("a.org", "/casinova", None, "allow"), "http://a.org/free-free": ("a.org", "/free-free", None, "allow"),
             "http://a.org/free-pills": ("a.org", "/free-pills", None, "block"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: tuple(r.by) for r in rows.select("url", url_filter.judge(F.col("url")).alias("by")).collect()} == cases


def test_url_terms_count_in_all_forms_and_languages():
    judge = url_filter.UrlJudge({}, url_filter.common_terms(), url_filter.SOFT_LIMIT)
    for words in ("free-bets", "cheapest-loans", "escorts", "wetten-kostenlos", "rencontres-gratuites", "apuestas-gratis", "glücksspiele", "gluecksspiele"):
        assert judge.rejects(f"http://{words}.example.net/"), words
    for words in ("loan-loans", "bet-betting", "freedom", "better-winter", "credit-insurance", "club-sportif", "hotel-paris"):
        assert not judge.rejects(f"http://{words}.example.net/"), words
    for words in ("adult-education", "adult-literacy-course", "ford-escort-parts", "police-escort", "free-software", "games-for-children",
                  "essex-county", "scunthorpe-news", "breast-cancer-care", "cocktail-recipes", "title-insurance", "sussex-university"):
        assert not judge.rejects(f"http://{words}.example.net/"), words
    own = url_filter.UrlJudge({}, url_filter.read_terms(["2 tulip tulips", ""]), url_filter.SOFT_LIMIT)
    assert own.rejects("http://a.example/tulips") and not own.rejects("http://a.example/casino")


def test_sketches_estimate_and_merge(spark):
    a, b = made_up_words(7, 4000), made_up_words(8, 4000)
    mixed = " ".join(a.split()[:2000] + b.split()[:2000])
    x, y, z, none = fingerprints.sketch_texts([a, mixed, a.upper(), ""])
    assert abs(fingerprints.resemblance(x, y) - 1 / 3) < 0.12 and abs(fingerprints.containment(x, y) - 0.5) < 0.2
    assert (x == z).all() and abs(fingerprints.distinct_shingles(x) / 3996 - 1) < 0.3 and fingerprints.resemblance(none, none) == 1
    rows = spark.createDataFrame([("g", a), ("g", b), ("g", None)], "k string, text string").withColumn("s", fingerprints.fingerprint("text"))
    whole = fingerprints.merge(fingerprints.sketch_texts([a, b]))
    assert fingerprints.merged_fingerprints(rows, ["k"], "s").first().s == fingerprints.to_text(whole)


def test_sketches_of_text_without_blanks():
    text = "".join(random.Random(4).choices("日本語文章検索言葉意味学習", k=400))
    whole, edited, other = fingerprints.sketch_texts([text, text[:300] + text[:100], text[::-1]])
    assert 0.4 < fingerprints.resemblance(whole, edited) < 0.95 and fingerprints.resemblance(whole, other) < 0.1


def test_sketches_and_likeness_in_one_step(spark):
    rows = spark.createDataFrame([("a b c d e f", "a b c d e g"), (None, ""), ("x", None)], "a string, b string")
    found = rows.select("a", "b", fingerprints.fingerprints_and_likeness("a", "b").alias("f"), fingerprints.fingerprint("b").alias("own")).collect()
    assert [r.f.likeness for r in found] == [[1, 1 / 3], [1, 1], [1, 0]] and all(r.f.fingerprints[1] == r.own for r in found)
