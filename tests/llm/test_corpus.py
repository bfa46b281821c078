"""Every corpus operator against a plain version, over small rows made up for the test."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from ordermart.llm import edits, exact, language, lines, mixing, packing, passages, private, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, size string, fingerprint int"
SHARED = " ".join(f"w{i}" for i in range(30))
TEXTS = [
    f"one two three {SHARED}\nsame line\nand another\nend",
    f"{SHARED} four five\nsame line\nand another",
    f"{SHARED} {SHARED}",
    "the cat sat on the mat",
    "the cat sat on the mat",
    "le chat était là\nélève",
    "",
    None,
    " \t\n",
    "x" * 5000,
    "many words " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "fr" if i == 5 else "en", None if i == 3 else f"s{i % 3}", "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[3], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs):
    seen, expected = {}, {}
    for doc_id, text in [*enumerate(TEXTS), (None, TEXTS[3])]:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + 20))
        expected[doc_id] = " ".join(word for i, word in enumerate(words) if i not in gone)
    found = passages.remove_repeated_passages(docs).collect()
    assert len(found) == len(TEXTS) + 2
    assert all(row.text == expected[row.doc_id] for row in found)


def test_private_data(spark):
    # Invented addresses and numbers; the card and account numbers are the usual examples.
    text = "é mail a.b@c.example.org_d@e.example, 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111, +1 (202) 555-0100, account GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32"
    found = private.find_private_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    spans = [(span.kind, text[span.start : span.end]) for span in found[0].spans]
    assert spans == [
        ("email", "a.b@c.example.org"), ("email", "_d@e.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[1].spans == []


def test_account_numbers_end_where_their_country_says(spark):
    # The usual example numbers, with text made up around them.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]
    text = f"account {numbers[0]} BIC CAIXESBB, {numbers[1]} SWIFT, {numbers[2]} {numbers[3]} 2024 and {numbers[1]}X"
    found = private.find_private_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [text[span.start : span.end] for span in found if span.kind == "iban"] == numbers


def test_mix_hits_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    taken = defaultdict(int)
    for row in rows:
        taken[row.source] += row.taken
        assert row.taken == row.copies * row.size and row.copies <= 3
    sizes = {row.source: (row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sizes.values()) == pytest.approx(sum(size for size, _ in sizes.values()))


def test_knapsack_fits_exactly():
    import numpy as np

    sizes, counts = np.array([7, 11, 13]), np.array([5, 5, 5])
    assert int(sizes @ mixing.fit(sizes, counts, 7 * 3 + 11 + 13 * 2)) == 58


def test_large_sources_keep_their_shares():
    import numpy as np

    sizes, counts = np.array([500, 1000]), np.array([10**8, 10**8])
    budget = 10**11
    taken = mixing.fit(sizes, counts, budget)
    assert int(sizes @ taken) == budget
    assert taken / counts == pytest.approx([2 / 3, 2 / 3], abs=1e-3)


def test_near_duplicates(docs):
    found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    assert found[4].component_id == 3 == found[None].component_id
    assert found[6].component_id == found[7].component_id == found[8].component_id == 6
    assert simhash.keep_one_of_each_group(docs).where("doc_id = 4").isEmpty()


def test_packing_is_gapless(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = defaultdict(list)
    for row in packing.pack_documents(docs, tokenizer, 256).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(size for _, size in pieces[:i]) for i in range(len(pieces))]
        assert sum(size for _, size in pieces) <= 256


def test_languages(docs):
    found = {row.doc_id: row.lang_pred for row in language.identify(docs, language.train(docs)).collect()}
    assert found[3] == "en" and found[5] == "fr" and found[6] == found[7] == found[8] == "und"


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "été", None)]
    unlabelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in language.documents_in_a_language(unlabelled).collect()) == [1, 4]


def test_fingerprints_follow_edits(spark):
    text = " ".join(re.sub("[0-9]", lambda d: "abcdefghij"[int(d[0])], str(i * i)) for i in range(400))
    frame = spark.createDataFrame([(1, text), (2, text[:500] + "new" + text[500:]), (3, text[::-1]), (4, text), (5, None)], "doc_id int, text string")
    found = edits.edit_fingerprints(frame, ["text"]).withColumnRenamed("text", "fingerprint").checkpoint()
    prints = {row.doc_id: row.fingerprint for row in found.collect()}
    alike = lambda a, b: 1 - sum((x ^ y & -1).bit_count() if x ^ y >= 0 else ((x ^ y) + 2**64).bit_count() for x, y in zip(prints[a], prints[b])) / 128
    assert prints[1] == prints[4] and alike(1, 2) > 0.6 > 0.4 > alike(1, 3)
    assert {row.doc_id: row.near_id for row in edits.near_groups(found).collect()}[4] == 1


def test_near_fingerprints_are_found(spark):
    import numpy as np

    # Fingerprints made up for the test: pairs that differ in 25 of 256 bits, as many as near ones may.
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2, (1000, 256), np.uint8)
    flips = rng.permuted(np.tile(np.arange(256) < 25, (1000, 1)), axis=1)
    rows = np.packbits(np.concatenate([bits, bits ^ flips]), axis=1).view(np.int64).tolist()
    found = edits.near_groups(spark.createDataFrame(list(enumerate(rows)), "doc_id long, fingerprint array<long>")).collect()
    groups = {row.doc_id: row.near_id for row in found}
    assert all(groups[i] == i for i in range(1000))
    assert sum(groups[1000 + i] == i for i in range(1000)) >= 960


def test_chains_of_near_fingerprints_are_one_group():
    import numpy as np

    # Made-up fingerprints: each differs from the one before in 20 bits, and the last from all others.
    bits = np.array([np.arange(256) < n for n in (0, 40, 20, 60, 200)], np.uint8)
    assert sorted(edits.star_links(np.packbits(bits, axis=1).view(np.uint64), 25)) == [(0, 1), (0, 2), (0, 3)]


def test_repeated_lines(docs):
    found = {row.doc_id: row for row in lines.remove_repeated_lines(docs).collect()}
    assert found[0].n_removed == 0 and found[1].text == f"{SHARED} four five" and found[7].text is None


def test_repeated_runs_of_any_length(spark):
    # Lines made up for the test; they have no, one, two or many words.
    choice = random.Random(5)
    known = ["", " ", "a", "b", "c d", "e f", "one two three", " ".join(f"w{i}" for i in range(168))]
    texts = ["\n".join(choice.choices(known, k=choice.randrange(1, 9))) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        split = text.split("\n")
        worded = [i for i, line in enumerate(split) if line.split()]
        gone = set()
        for a in range(len(worded)):
            for b in range(a + 1, len(worded) + 1):
                run = tuple(split[i] for i in worded[a:b])
                earlier = any(run == tuple(split[i] for i in worded[c : c + b - a]) for c in range(a))
                if (run in seen or earlier) and len(" ".join(run).split()) >= 3:
                    gone |= set(range(worded[a], [*worded, len(split)][b]))
        seen |= {tuple(split[i] for i in worded[a:b]) for a in range(len(worded)) for b in range(a + 1, len(worded) + 1)}
        expected.append(("\n".join(line for i, line in enumerate(split) if i not in gone), len(gone)))
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row.text, row.n_removed) for row in found] == expected


def test_exact_copies(docs):
    rows = exact.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row.text_sha256].append(row)
    assert len(groups) == len({text or "" for text in TEXTS})
    for group in groups.values():
        assert sum(row.kept for row in group) == 1 and {row.group_size for row in group} == {len(group)}
        assert {row.keep_id for row in group} == {max(row.doc_id for row in group if row.doc_id is not None)}
    assert exact.distinct_documents(docs).count() == len(groups)
    assert hashlib.sha256(b"").hexdigest() in groups


def test_shards_are_even(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_hilbert_curve_visits_neighbours():
    import numpy as np

    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = points[np.argsort(sharding.hilbert_index(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_empty_tables(empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.train(empty)
    for operator in (
        passages.remove_repeated_passages, private.find_private_data, mixing.mix_sources, simhash.near_duplicates, exact.exact_duplicates,
        lines.remove_repeated_lines, sharding.shard_documents, lambda docs: packing.pack_documents(docs, tokenizer), lambda docs: language.identify(docs, model),
    ):
        assert operator(empty).collect() == []
