"""The document operators against brute force on small rows and on the table with odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from skycatalog.llm import exact_dedup, line_dedup, mixing, personal_data, sharding, simhash
from skycatalog.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard int, tokens string"
ROWS = [
    (1, "one two  three", "en", "a"), (2, "one two three", "en", None), (3, None, None, "a"), (4, "", "de", "b"),
    (5, " one two three", "de", "a"), (5, " one two three", "de", "a"), (None, "loose row", "en", "a"),
    (6, "word " * 30_000, "en", "a"), (7, "\n\n\t", "en", "b"), (8, "one two three", "en", "b"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(*r, "x", 9, "y") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module", params=["small", "odd"])
def docs(request, spark, odd):
    return request.getfixturevalue("small") if request.param == "small" else read_table(spark, odd, "documents")


def test_exact_groups_match_brute_force(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.select("doc_id", "text").collect()]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    least = {t: min((d for d in ids if d is not None), default=None) for t, ids in groups.items()}
    want = Counter((d, least[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in rows)
    got = exact_dedup.exact_groups(docs, leaves=8, fan_in=2).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert kept == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)


def test_shards_are_contiguous_and_even(docs):
    rows, shards = sharding.shard_rows(docs, 7).collect(), defaultdict(list)
    want = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == want
    for r in rows:
        shards[r.shard].append(r)
    largest, share = max(r["size"] for r in rows), sum(r["size"] for r in rows) / 7
    order = []
    for shard in sorted(shards):
        assert sorted(r.slot for r in shards[shard]) == list(range(len(shards[shard])))
        assert abs(sum(r["size"] for r in shards[shard]) - share) <= largest
        order += [(r.text_key, r.id_key) for r in sorted(shards[shard], key=lambda r: r.slot)]
    assert order == sorted(order)
    placed = sharding.with_shards(docs, 7)
    assert set(placed.columns) == {*docs.columns, "shard"}
    assert Counter((r.doc_id, r.shard) for r in placed.collect()) == Counter((r.doc_id, r.shard) for r in rows)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least_reachable(prints, bits):
    """Smallest id per row, over rows whose fingerprints differ in at most `bits` bits."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= bits:
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i, (doc, _) in enumerate(prints):
        groups[find(i)].append(doc)
    return {i: min((d for d in groups[find(i)] if d is not None), default=None) for i in range(len(prints))}


def test_near_duplicates_match_brute_force(docs):
    texts = docs.select("doc_id", "text").limit(500).collect()
    prints = [(r.doc_id, _fingerprint(r.text)) for r in texts]
    least = _least_reachable(prints, 4)
    want = Counter((doc, fp, least[i]) for i, (doc, fp) in enumerate(prints))
    some = docs.sparkSession.createDataFrame([(r.doc_id, r.text) for r in texts], "doc_id long, text string")
    got = simhash.near_duplicates(some).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want


def test_one_row_of_each_near_duplicate_group_stays(spark):
    same, other = "a b c d e f g", "quite another text of seven words"
    rows = [(4, same), (2, same), (2, same), (None, same), (2, other), (9, other), (None, ""), (None, None), (None, "x y"), (None, "x y")]
    docs = spark.createDataFrame([(i, t, n, 1) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n int, root int")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "x y"), (2, same), (2, other)]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_links_connect_what_all_pairs_connect(spark):
    # Chains of fingerprints that differ in 1 to 5 bits, in one half and across both.
    import random
    draw, prints = random.Random(3), []
    for _ in range(60):
        at = draw.getrandbits(64)
        for _ in range(8):
            for b in draw.sample(range(64), draw.randint(1, 5)):
                at ^= 1 << b
            prints.append(at)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    edges = simhash.links(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r.node: r.root for r in simhash.components(edges).collect()}
    got = [roots.get(p, p) for p, in signed]
    least = _least_reachable([(p, p % (1 << 64)) for p, in signed], 4)
    assert got == [least[i] for i in range(len(signed))]


BOILER = "This notice stands under every text."
LINES = [
    (1, f"first text starts here\n{BOILER}\nshort"), (2, f"another text, longer than that\n{BOILER}\nshort\nand more to read here"),
    (3, "short\nshort"), (4, None), (5, ""), (6, f"{BOILER}\nshort"), (7, "a line that is said twice\na line that is said twice"),
]


def test_repeated_lines_go_from_later_documents(spark):
    docs = spark.createDataFrame([(*r, 5) for r in LINES], "doc_id long, text string, lines_removed int")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (LINES[0][1], 0), 2: ("another text, longer than that\nand more to read here", 2), 3: ("short\nshort", 0),
        4: (None, 0), 5: ("", 0), 6: ("", 2), 7: ("a line that is said twice", 1)}


def test_repeated_runs_of_short_lines_go(spark):
    rows = []
    for size in range(1, 21):
        # Lines of `size` characters that no other size has; runs of 100 lines, with empty ones between and around.
        run = "\n".join(["", *(chr(0x4E00 + 100 * size + i) * size + "\n" * (i % 7 == 3) for i in range(100)), ""])
        rows += [(2 * size, f"{size} first{run}{size} end"), (2 * size + 1, f"{size} second{run}{size} stop")]
    rows += [(100, "\n" * 50_000), (101, "a" + "\n" * 50_000 + "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    for size in range(1, 21):
        assert got[2 * size] == rows[2 * size - 2][1] and got[2 * size + 1] == f"{size} second\n{size} stop"
    assert got[100] == rows[-2][1] and got[101] == rows[-1][1]


def test_a_run_that_overlaps_itself_keeps_its_first_copy(spark):
    docs = spark.createDataFrame([(1, "\n".join("0" * 60)), (2, "\n".join("ab" * 30))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "\n".join("0" * 20), 2: "\n".join("ab" * 10)}


def test_line_dedup_keeps_one_copy_of_every_line(docs):
    got = line_dedup.drop_repeated_lines(docs.select("doc_id", "text")).collect()
    before = [line for r in docs.collect() for line in (r.text or "").split("\n")]
    after = Counter(line for r in got for line in (r.text or "").split("\n"))
    assert len(got) == docs.count()
    assert set(after) >= set(before) - {""}
    unique_rows = docs.select("doc_id", "text").distinct().count() == docs.count()
    if unique_rows:
        assert all(n == 1 for line, n in after.items() if len(line) >= line_dedup.MIN_CHARS)


PERSONAL = [
    (1, "Write to jo.doe+x@mail.example.org, or a@b.c_x@d.e now"), (2, "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5"),
    (3, "cards 4111 1111 1111 1111 and 4111 1111 1111 1112"), (4, "call +49 (30) 1234-5678. or +1 2"), (5, None), (6, ""),
    (7, "1" * 40_000), (8, "a@" + "b." * 20_000 + "c"), (9, "é€ 𝄞 x@y.zz +4930123456789"), (9, "é€ 𝄞 x@y.zz +4930123456789"), (None, "q@r.st"),
]


def _base_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)}
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in enumerate(rules.items())
             if kind != "ip" or len(text) < 30_000 for m in re.finditer(pattern, text) if valid(m[0])]
    return ",".join(s for _, _, s in sorted(found))


def _checked(docs):
    rows = docs.select("doc_id", "text").collect()
    got = personal_data.span_digests(personal_data.find_personal_data(docs)).collect()
    want = Counter((r.doc_id, hashlib.sha256(_base_spans(r.text or "").encode()).hexdigest()) for r in rows)
    assert Counter((r.doc_id, r.base_sha256) for r in got) == want
    return {r.doc_id: r for r in got}


def test_personal_data_matches_patterns(spark):
    got = _checked(spark.createDataFrame(PERSONAL, "doc_id long, text string"))
    assert got[3].spans == "card:6:25" and got[3].n_card == 1 and got[4].n_phone == 1


def test_personal_data_on_odd_rows(spark, odd):
    _checked(read_table(spark, odd, "documents"))


def test_terms_that_reveal_an_entity_are_removed(spark):
    rows = [(i, f"text {w} asks Quillon at q@corp.example about {w}") for i, w in enumerate("red blue green black white".split())]
    rows += [(i + 10, f"text {w} asks nobody about it") for i, w in enumerate("red blue green black white".split() * 40)]
    rows.append((900, "Here Quillon is named alone"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert "Quillon" not in clean[900] and "named alone" in clean[900]
    assert clean[0].startswith("text red asks") and "[EMAIL]" in clean[0] and clean[10] == rows[5][1]


OTHERS = [(i + 10_000, f"text {i % 7} asks nobody about it") for i in range(2000)]


def _made_up_words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("bcdfgklmnprst", k=3)) + "a" * draw.randrange(1, 3) + draw.choice("lmnr") for _ in range(n)]


@pytest.mark.parametrize("changed", [0, 3])
def test_copied_texts_keep_their_words(spark, changed):
    article = _made_up_words(1, 120)
    rows = []
    for i in range(6):
        words = list(article)
        for j in random.Random(i).sample(range(120), changed):
            words[j] = f"changed{'abcdef'[i]}"
        # Whole copies, and the article as a passage of longer texts; each copy of it holds the address.
        before, after = (_made_up_words(i + 10, 30), _made_up_words(i + 20, 30)) if i % 2 else ([], [])
        rows.append((i, " ".join([*before, *words[:60], "q@corp.example", *words[60:], *after])))
    docs = spark.createDataFrame([*rows, *OTHERS], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean == {i: text.replace("q@corp.example", "[EMAIL]") for i, text in [*rows, *OTHERS]}


def test_names_in_different_passages_go_and_all_else_stays(spark):
    """A name in the heading, far from the address, right before it and right behind it."""
    shapes = ["Quillon {} q@corp.example {}", "{} Zorblax z@x.example {}", "{} y@x.example Yarrow {}"]
    rows = [(10 * s + i, shape.format(*[" ".join(_made_up_words(100 * s + 10 * i + side, 20)) for side in (0, 1)]))
            for s, shape in enumerate(shapes) for i in range(3)]
    docs = spark.createDataFrame([*rows, *OTHERS, (900, "text asks Quillon")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    want = {i: re.sub("Quillon|Zorblax|Yarrow", "", re.sub(r"\S+@\S+", "[EMAIL]", text)) for i, text in rows}
    assert {i: clean[i] for i in want} == want and clean[900] == "text asks " and clean[10_000] == OTHERS[0][1]


def test_mix_follows_weights_and_shares_shortages(spark):
    rows = [(i, "w " * 10, "en", "big") for i in range(600)] + [(i, "w " * 10, "en", "tiny") for i in range(600, 610)]
    rows += [(i, "w " * 10, "de", None) for i in range(700, 1000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, copies int")
    got = mixing.mix_sources(docs, ["lang", "source"], {"lang": {"en": 1, "de": 1}}, 0.5, 2).collect()
    tokens = Counter()
    for r in got:
        tokens[r.lang, r.source] += r.copies * r.tokens
    # 4550 tokens, half per language; "tiny" gives its 100 twice and "big" makes up for what it lacks.
    assert abs(tokens["en", "tiny"] - 200) <= 10 and abs(tokens["en", "big"] - 2075) <= 10 and abs(tokens["de", None] - 2275) <= 10


def test_branch_without_weight_leaves_its_budget_to_others(spark):
    leaves = spark.createDataFrame([("en", "a", 100), ("en", "b", 900), ("de", "a", 1000)], "lang string, source string, tokens long")
    got = mixing.leaf_budgets(leaves, ["lang", "source"], {"source": {"b": 0}}, 1000, 1)
    # English has only the 100 tokens of "a" to give, so German gets the other 900.
    assert {(r.lang, r.source): r.budget for r in got.collect()} == {("en", "a"): 100, ("de", "a"): 900}


def test_mix_on_odd_rows(docs):
    got = mixing.mix_sources(docs, ["lang", "source"], {}, 1.0, 1)
    assert got.agg({"copies": "max"}).first()[0] == 1
    assert got.count() == docs.count()


def test_empty_tables(empty):
    results = [exact_dedup.exact_groups(empty), sharding.shard_rows(empty), sharding.with_shards(empty), simhash.near_duplicates(empty),
               line_dedup.drop_repeated_lines(empty), personal_data.find_personal_data(empty), personal_data.sanitise(empty),
               mixing.mix_sources(empty, ["lang", "source"], {}, 1.0, 4)]
    assert [r.count() for r in results] == [0] * len(results)
