"""Corpus operators on small documents made up for these tests, against plain Python."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.llm import contamination, exact_copies, licenses, near_copies, packing, pseudonyms, quality, repeats, secret_scan, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "st") for b in ("an", "el", "is", "or", "ut", "ay")]


def prose(seed, length=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(length))


def edited(text, seed, changes):
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


# Nulls, empty and one-word texts, a long one, copies, near copies, repeated rows and a repeated id.
ROWS = [
    (1, prose(1)), (2, prose(1)), (3, edited(prose(1), 1, 1)), (4, edited(prose(1), 2, 12)), (5, None), (6, ""), (7, "One"),
    (8, "one"), (9, prose(9, 4000)), (10, prose(10) + " " + prose(1, 40)), (11, prose(11)), (11, prose(11)), (12, prose(12)),
    (12, prose(13)), (None, prose(1)), (13, "é漢 don't 'tis <|endoftext|> \n\n  x"), (14, "a " * 300), (15, "!" * 200),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows beside columns whose names operators use themselves."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string")
    for name in ("class", "digest", "shard", "row", "spans", "keep_id", "component", "good", "host", "anchors"):
        frame = frame.withColumn(name, F.lit("x"))
    return frame.repartition(3)


def text_of(text):
    return text or ""


def collected(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=repr)


def operators(spark):
    """Every operator over documents alone."""
    items = spark.createDataFrame([(1, prose(1, 40)), (2, None), (3, "")], "item_id long, text string")
    samples = spark.createDataFrame([("identifier", False)], "value string, random boolean")
    labels = spark.createDataFrame([(1, True), (9, None), (None, True)], "doc_id long, good boolean")
    return {
        "copies": exact_copies.exact_copies,
        "one copy": exact_copies.without_copies,
        "tokens": lambda d: token_counts.token_counts(d, VOCABULARY),
        "packed": lambda d: packing.pack(d, VOCABULARY),
        "secrets": lambda d: secret_scan.find_secrets(d, secret_scan.train(samples)),
        "licences": licenses.find_licenses,
        "pseudonyms": lambda d: pseudonyms.pseudonymize(d, b"key"),
        "quality": lambda d: quality.rate(d, quality.train(d, labels), F.lit(None), F.lit("p")),
        "contaminated": lambda d: contamination.contaminated(d, items),
        "uncontaminated": lambda d: contamination.without_contaminated(d, items),
        "near copies": near_copies.near_copies,
        "one near copy": near_copies.without_near_copies,
        "repeats": repeats.without_repeats,
    }


def test_empty_tables_and_odd_rows(spark, docs):
    per_row = ("copies", "tokens", "secrets", "licences", "pseudonyms", "quality", "near copies", "repeats")
    for name, operator in operators(spark).items():
        assert operator(docs.limit(0)).collect() == [], name
        rows = operator(docs).collect()
        assert len(rows) == len(ROWS) or name not in per_row, name


def test_only_unusable_rows(spark):
    frame = spark.createDataFrame([(None, None), (None, None), (1, None), (2, "")], "doc_id long, text string")
    for name, operator in operators(spark).items():
        operator(frame).collect()


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies_compare_whole_texts(docs, digest):
    """Also with a digest that many different texts share."""
    same = lambda text: [i for i, t in ROWS if text_of(t) == text_of(text) and i is not None]
    expected = [(i, max(same(t)), len([1 for _, o in ROWS if text_of(o) == text_of(t)]), i == max(same(t))) for i, t in ROWS]
    found = exact_copies.exact_copies(docs, digest=digest, shards=4)
    assert collected(found, "doc_id", "keep_id", "group_size", "kept") == sorted(expected, key=repr)


def test_one_copy_of_each_text_stays(docs):
    found = exact_copies.without_copies(docs, shards=4)
    assert found.columns == docs.columns
    best = {}
    for i, t in ROWS:
        best[text_of(t)] = max(best.get(text_of(t), -1), -1 if i is None else i)
    assert sorted((r.doc_id, text_of(r.text)) for r in found.collect()) == sorted((i, t) for t, i in best.items())


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    expected = [(i, len(text_of(t).encode()), len(library.encode(text_of(t), add_special_tokens=False).ids)) for i, t in ROWS]
    assert collected(token_counts.token_counts(docs, VOCABULARY), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=repr)


def test_packing_round_trip(docs):
    capacity, library = 64, Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack(docs.where("doc_id < 11"), VOCABULARY, capacity).collect()
    for doc_id, text in ROWS:
        if doc_id is None or doc_id >= 11:
            continue
        ids = [*library.encode(text_of(text), add_special_tokens=False).ids, 0]
        own, at = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece), 0
        for p in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length])
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(part))
            at += p.length
        assert at == len(ids) and all(p.length == capacity for p in own[1:])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
    assert len(sequences) <= 1 + -(-sum(p.length for p in pieces) // capacity)


def jaccard_components(width, percent):
    def shingles(text):
        words = text_of(text).encode().lower().split()
        return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and None not in (ROWS[a][0], ROWS[b][0]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [[i for (i, _), g in zip(ROWS, group) if g == own and i is not None] for own in group]
    return [(i, min(own, default=None), len(s)) for (i, _), own, s in zip(ROWS, ids, sets)]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80), (1, 50)])
def test_near_copies_equal_all_pairs(docs, width, percent):
    found = near_copies.near_copies(docs.where("doc_id is not null"), width, percent)
    expected = [e for e in jaccard_components(width, percent) if e[0] is not None]
    assert collected(found, "doc_id", "component_id", "n_shingles") == sorted(expected, key=repr)


def test_near_copies_in_blocks(spark, monkeypatch):
    """A family larger than a block is still linked as a whole."""
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    frame = spark.createDataFrame([(k, edited(prose(1, 300), k, k % 4)) for k in range(60)], "doc_id long, text string")
    assert near_copies.near_copies(frame).select("component_id").distinct().count() == 1


def removed_by_force(rows, length=repeats.LENGTH):
    seen, expected = {}, []
    for doc_id, text in rows:
        data = text_of(text).encode()
        for k in range(len(data) - length + 1):
            seen[data[k : k + length]] = min(doc_id, seen.get(data[k : k + length], doc_id))
    for doc_id, text in rows:
        data = text_of(text).encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] < doc_id:
                gone[k : k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(expected, key=repr)


@pytest.mark.parametrize("frequent", [5000, 1])
def test_repeats_equal_brute_force(docs, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    rows = [r for r in ROWS if r[0] is not None]
    found = repeats.without_repeats(docs.where("doc_id is not null"))
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == removed_by_force(rows)


def test_repeats_frequent_only_over_all_slices(spark, monkeypatch):
    """A passage that each slice of the documents has three times, and all of them together twelve times."""
    monkeypatch.setattr(repeats, "FREQUENT", 5)
    rows = [(k, f"{prose(k, 30)} {prose(50, 40)} {prose(100 + k, 30)}") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    found = repeats.without_repeats(docs)
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == removed_by_force(rows)


def test_repeats_without_broadcasts(docs, monkeypatch):
    """Texts that have to move for the last join come back whole, and none move to learn their shared anchors."""
    moved = []
    monkeypatch.setattr(repeats, "small", lambda frame, **_: moved.append(frame.columns) or frame)
    rows = [r for r in ROWS if r[0] is not None]
    found = repeats.without_repeats(docs.where("doc_id is not null"))
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == removed_by_force(rows)
    # Keys of whole copies and the final spans are all that texts are joined with.
    assert moved == [["digest", "first_doc"], ["doc_id", "text_key"], ["doc_id", "text_key", "copied", "spans"]]


def test_repeats_filter_too_small(docs, monkeypatch):
    """A filter with few bits lets more anchors pass, and the result stays the same."""
    monkeypatch.setattr(repeats, "FILTER_BYTES", 10)
    rows = [r for r in ROWS if r[0] is not None]
    found = repeats.without_repeats(docs.where("doc_id is not null"))
    assert collected(found, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == removed_by_force(rows)


def test_contaminated_documents(spark):
    item = prose(77, 40)
    part = " ".join(item.split()[:20])
    rows = [(1, prose(5, 3000) + " " + item.upper().replace(" ", ", ") + " " + prose(6, 3000)), (2, prose(5) + part), (3, item), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, prose(78, 40)), (8, prose(78, 40))], "item_id long, text string")
    assert collected(contamination.contaminated(docs, items), "doc_id", "item_id") == [(1, 7), (3, 7)]
    assert collected(contamination.without_contaminated(docs, items), "doc_id") == [(2,), (4,)]


def test_licences(spark):
    rows = [
        (1, "Released under the MIT License. " + prose(1)), (2, "THE MIT-LICENSE and Apache license"), (3, "Licensed under CC BY-NC 4.0."),
        (4, prose(3) + " Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (5, "a driving license from MIT"), (6, None),
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(1, 7)] == [["mit"], ["apache", "mit"], ["cc-by-nc"], ["mit"], [], []]
    assert (found[2].places, found[2].n_words, found[1].places) == ([1, 4], 6, [3])


def test_licences_bundled_in_one_file(spark):
    """Short notices made of words that many files have are found beside all others."""
    common = ["Licensed under CC BY-NC 4.0.", "Licensed under the GNU Lesser General Public License."]
    bundle = ". ".join(notice for _, notice, _ in licenses.NOTICES)
    docs = spark.createDataFrame([(0, bundle), *((k, common[k % 2]) for k in range(1, 41))], "doc_id long, text string")
    found = licenses.find_licenses(docs).where("doc_id = 0").first()
    assert found.labels == sorted({label for label, _, _ in licenses.NOTICES})


def test_secrets(spark):
    """The keys are made up for this test."""
    rows = [(1, 'x token = "abc" API_KEY:Zx81kQ== AKIA' + "Q7" * 10), (2, "commit " + "0a1b" * 7), (3, "key q8ZrT2vLx0Wm9KdPb4NcY7sHf1Jg end"), (4, "an_ordinary_identifier_name_here")]
    code = " identifier_name = read_file(ordinary_value) if is_here and max_index else get_default_name(handle) "
    docs = spark.createDataFrame(rows + [(k, prose(k) + code) for k in range(10, 30)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[1] == [("assign", 16, 32), ("access", 33, 57)]
    assert spans[2] == [("hex", 7, 35)] and spans[3] == [("random", 4, 32)]
    assert not any(spans[k] for k in (4, *range(10, 30)))


def test_pseudonyms_keep_format_and_links(spark):
    """The personal data is made up for this test."""
    text = "Card 4111 1111 1111 1111, born 1980-02-29, IBAN GB82 WEST 1234 5698 7654 32, a.b@c.example, 10.0.0.1, +1 (017) 555-7713"
    docs = spark.createDataFrame([(1, text), (2, "again 4111-1111-1111-1111 and 1980-13-29")], "doc_id long, text string")
    one, two = (r.text for r in pseudonyms.pseudonymize(docs, b"key").orderBy("doc_id").collect())
    card = re.search(r"Card ((\d{4} ?){4})", one)[1].replace(" ", "")
    assert card != "4111111111111111" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert two.replace("-", "").startswith(f"again {card}") and two.endswith("1980-13-29")
    assert re.sub(r"[A-Za-z0-9]", "0", one) == re.sub(r"[A-Za-z0-9]", "0", text) or "." in one
    assert pseudonyms.rewrite(one, b"key", undo=True)[0] == text
    assert sorted(pseudonyms.permute(k, 100, b"key", "x") for k in range(100)) == list(range(100))


@pytest.mark.parametrize("value", [
    "+1 (826) 555-4081", "+1 826 555 4081", "+18265554081", "+44 20 7946 0958", "+46 70 123 45 67", "+48 123 456 789", "+45 12 34 56 78",
    "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32",
])
def test_pseudonyms_do_not_depend_on_what_follows(value):
    """The numbers are made up for this test or are published examples."""
    alone, found = pseudonyms.rewrite(value, b"key")
    assert alone != value and found.total() == 1
    for after in (" 190", " 2024", " EUR", ", 7"):
        assert pseudonyms.rewrite(value + after, b"key")[0] == alone + after
        assert pseudonyms.rewrite(alone + after, b"key", undo=True)[0] == value + after
    address = pseudonyms.rewrite("190.137.223.204", b"key")[0]
    assert pseudonyms.rewrite(f"{value} 190.137.223.204", b"key")[0] == f"{alone} {address}"


def test_phone_numbers_with_extensions_stay_whole():
    """The number is made up for this test."""
    new, found = pseudonyms.rewrite("+49 30 1234 5678-12", b"key")
    assert found == {"phone": 1} and pseudonyms.rewrite("+49 30 1234 5678", b"key")[0] not in new


def test_quality_on_held_out_documents(spark):
    """Poor documents shout; the classifier learns it from one half and is judged on the other."""
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! ")) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("site", F.col("doc_id") % 7)
    labels = spark.createDataFrame([(k, bool(k % 3)) for k in range(300)], "doc_id long, good boolean")
    rated = quality.rate(docs, quality.train(docs, labels), F.col("site"), F.lit("p")).where("doc_id >= 300").collect()
    assert sum(r.kept == bool(r.doc_id % 3) for r in rated) > 0.98 * len(rated)


def test_quality_knows_inflected_insults(spark):
    """Rude documents return to forms of one made-up insult; each form is too rare to be learned for itself."""
    draw = random.Random(4)
    rude = lambda k: " ".join(f"{w} grunz{draw.choice(WORDS)}{draw.choice(WORDS)}" if n % 15 == 0 else w for n, w in enumerate(prose(k, 60).split()))
    docs = spark.createDataFrame([(k, prose(k, 60) if k % 4 else rude(k)) for k in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, bool(k % 4)) for k in range(300)], "doc_id long, good boolean")
    rated = quality.rate(docs, quality.train(docs, labels), F.lit("h"), F.lit("p")).where("doc_id >= 300").collect()
    assert sum(r.kept == bool(r.doc_id % 4) for r in rated) > 0.98 * len(rated)


def test_sparse_sites_lean_on_the_whole(spark):
    """Two unclear documents: the one from a poor site is rated lower."""
    rows = [(k, prose(k, 60) if k >= 200 or k % 10 == 0 else prose(k, 60).upper(), "bad" if k < 200 else "good") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    labels = docs.select("doc_id", (F.col("text") != F.upper("text")).alias("good"))
    rated = quality.rate(docs, quality.train(docs, labels), F.col("site"), F.lit("p"))
    shares = {r.doc_id: r.site_share for r in rated.collect()}
    assert shares[0] < shares[300]
