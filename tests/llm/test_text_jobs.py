"""Text operations on small rows made up for the tests: nulls, empty and long texts, ties, repeats."""

import collections
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketsnap.llm import bpe, exact, hosts, language, near, overlap, pseudonyms, quality, rans, token_files, token_scan

FOLDER = Path(os.environ["TOKENIZER_DIR"])
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(draw.integers(50)) for i in draw.integers(len(WORDS), size=n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "..."), (5, "a  b\n c "), (6, "é ñ 漢字 🙂\x1c x"), (7, "it's 10% <|endoftext|>\n\n"),
       (8, prose(1, 40)), (9, prose(1, 40)), (9, prose(1, 40)), (10, prose(2, 60_000)), (None, "no id"), (None, "no id")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows with columns named like those that the operations add."""
    rows = [(i, text, "en", 0.5, "x", 7) for i, text in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, token_ids string, `a.b` int")


def test_piece_ids_equal_the_rank_files_own_and_decode_to_the_text(odd):
    ranks = bpe.read_ranks(FOLDER / bpe.MULTILINGUAL_RANKS)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={p: i for i, p in enumerate(bpe.ranked_pieces(ranks))})
    rows = bpe.id_lists(bpe.decode(bpe.encode(odd, ranks), ranks)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row["ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


@pytest.mark.parametrize("hashed", [exact.content_hash, lambda text: F.lit("same")])
def test_exact_duplicates_also_when_all_hashes_collide(odd, hashed):
    groups = collections.defaultdict(list)
    for i, text in ODD:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = sorted(((i, min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g), key=str)
    found = exact.duplicates(odd, hashed=hashed)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found.collect()), key=str) == want
    kept = exact.drop_duplicates(odd, hashed=hashed)
    assert kept.columns == odd.columns and kept.count() == len(groups)


def test_near_duplicates_equal_brute_force(spark, odd):
    texts = {i: prose(i, 60) for i in range(100, 130)}
    for i in range(130, 190):  # copies with one or a few words changed
        words = texts[100 + i % 7].split()
        words[i % 50:i % 50 + 1 + i % 3] = ["changed"] * (1 + i % 3)
        texts[i] = " ".join(words)
    runs = {i: collections.Counter(tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in texts:
        for b in texts:
            if a < b and (runs[a] & runs[b]).total() >= 0.8 * (runs[a] | runs[b]).total():
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r["id"]: r["class_id"] for r in near.classes(docs).collect()} == {i: top(i) for i in texts}
    found = near.classes(odd).collect()
    assert len(found) == len(ODD) and all(r["kept"] == (r["id"] != 9) and r["links"] == 0 for r in found)
    assert {r["id"]: r["class_id"] for r in found} == {i: 8 if i == 9 else i for i, _ in ODD}
    assert near.drop_near_duplicates(odd).columns == odd.columns
    assert near.classes(docs.limit(0)).count() == 0


def test_near_duplicates_with_repeated_ids(spark):
    text = prose(1, 60)
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (2, prose(2, 60)), (3, text + " other"), (3, text + " others")],
                                 "doc_id bigint, text string")
    assert sorted(r["text"] for r in near.drop_near_duplicates(docs).collect()) == sorted([text, prose(2, 60)])


def test_near_duplicates_in_a_family_without_its_original(spark):
    draw, base = np.random.default_rng(5), prose(7, 300).split()
    texts = []
    for i in range(1000):  # edited copies made up for the test, most of them below the threshold to most others
        words = list(base)
        for k, at in enumerate(draw.integers(300, size=draw.integers(4, 6))):
            words[at] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    numbers = {}
    has = np.zeros((len(texts), 120_000), np.float32)
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(296):
            has[i, numbers.setdefault(tuple(words[k:k + 5]), len(numbers))] = 1
    has = has[:, has.sum(0) > 1]  # other runs are in no two texts
    both = has @ has.T
    least = np.arange(len(texts))
    alike = both / (2 * 296 - both) >= 0.8
    np.fill_diagonal(alike, True)
    while True:
        lower = np.where(alike, least, len(texts)).min(1)
        if (lower == least).all():
            break
        least = lower
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["id"]: r["class_id"] for r in near.classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == least.tolist()


def test_pairs_at_the_threshold_among_many_loosely_similar_texts(spark):
    draw, base = np.random.default_rng(6), prose(7, 300).split()
    rows = []
    for i in range(400):  # edited copies made up for the test, each with a twin of similarity 0.816
        words = list(base)
        for at in draw.integers(300, size=9):
            words[at] = f"edit{i}x{at}"
        rows.append((2 * i, " ".join(words)))
        for at in draw.choice(np.arange(5, 295, 10), 6, replace=False):
            words[at] = f"twin{i}x{at}"
        rows.append((2 * i + 1, " ".join(words)))
    found = near.classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.where("class_id <> id - id % 2").count() == 0


def test_longest_benchmark_matches(spark, odd):
    passage = prose(50, 30).split()
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "Short ITEM"), (3, None), (None, "!"), (1, " ".join(passage))],
                                  "item_id bigint, text string")
    docs = spark.createDataFrame([
        (1, "x " + ", ".join(passage[5:25]).upper() + " y"), (2, " ".join(passage[:9])), (3, "a short-item b short item"),
        (4, None), (5, ""), (6, " ".join(["x"] * 300_000 + passage))], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in overlap.find_overlaps(docs, items).withColumn("hit", overlap.words_hit(F.col("matches"))).collect()}
    assert {tuple(m) for m in rows[1]["matches"]} == {("1", 5, 1, 20)}
    assert [rows[i]["hit"] for i in range(1, 7)] == [20, 0, 4, 0, 0, 30]
    assert rows[6]["n_words"] == 300_030
    assert [r["doc_id"] for r in overlap.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 4, 5]
    assert overlap.drop_contaminated(odd, items.limit(0)).count() == len(ODD)


def test_language_of_held_out_texts(spark, odd):
    draw = np.random.default_rng(3)
    parts = {"aa": ["tion", "the", "ing", "and"], "bb": ["ción", "que", "los", "ñar"]}  # invented languages

    def text(lang):
        return " ".join("".join(draw.choice(parts[lang], 2)) for _ in range(30))

    rows = [(i, text(lang), lang) for i in range(60) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trees = language.train(docs.where("doc_id < 40"))
    judged = language.identify(docs.where("doc_id >= 40"), trees)
    assert judged.where("lang_pred <> lang or score < 0.9").count() == 0
    found = [r["lang_pred"] for r in language.identify(odd.where("doc_id < 5").orderBy("doc_id"), trees).collect()]
    assert found == ["und"] * 4
    assert language.identify(odd, language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_quality_ranks_held_out_texts(spark, odd):
    rows = [(i, prose(i, 50) if i % 3 else " ".join([WORDS[i % 16]] * 50), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    featured = quality.with_features(docs.union(odd.select("doc_id", "text", F.lit(None))))
    scored = quality.quality_scores(featured, docs.where("doc_id < 200").select("doc_id", "quality"))
    assert scored.where("doc_id between 200 and 299 and predicted <> quality").count() <= 2
    assert scored.where("score between 0 and 1").count() == 300 + len(ODD)


def test_quality_learns_from_every_mark(spark, monkeypatch):
    """Each document has a feature of its own kind, so a pair shows which documents it is made of."""
    monkeypatch.setattr(quality, "BLOCK", 100)
    marks = [(i, [float(i)] + [0.0] * (quality.FEATURES - 1), int(i % 20 > 0)) for i in range(2000)]
    known = spark.createDataFrame(marks, "mark bigint, features array<double>, quality int").withColumn("mark", F.xxhash64("mark"))
    plain = np.zeros(quality.FEATURES), np.full(quality.FEATURES, 1000.0)
    pairs = quality.marked_pairs(known, {0: 100, 1: 1900}, *plain).select(F.col("difference")[0].alias("d"), F.col("difference")[quality.FEATURES].alias("s"))
    # From a - b and a * a - b * b follow a and b.
    rows = np.array(pairs.where("d <> 0").collect())
    total = rows[:, 1] / rows[:, 0]
    found = np.round(1000 * np.concatenate([total + rows[:, 0], total - rows[:, 0]]) / 2).astype(int)
    assert set(found) == set(range(2000))


def test_exact_quantile_is_that_of_all_values(spark):
    draw = np.random.default_rng(5)
    values = np.concatenate([draw.normal(size=30_000), np.zeros(5_000)])
    table = spark.createDataFrame([(float(x),) for x in values], "value double").repartition(7)
    for part in (0.0, 0.1437, 0.5, 1.0):
        assert quality.exact_quantile(table, part) == pytest.approx(np.quantile(values, part), abs=1e-12)


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Addresses and numbers made up for the test.
    text = "x.y@mail.example.com 4111 1111 1111 1111 and 4111111111111112, 10.0.0.1 on 1984-02-29 or 2001-02-30; +1 (415) 555-1234"
    docs = spark.createDataFrame([(1, text), (2, "again 10.0.0.1"), (3, None), (4, "plain")], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    found = re.fullmatch(r"([a-p]+)@mail.example.com (\d{4} \d{4} \d{4} \d{4}) and 4111111111111112, (\d+(?:\.\d+){3}) "
                         r"on (\d{4}-\d\d-\d\d) or 2001-02-30; (\+1 \(\d{3}\) \d{3}-\d{4})", rows[1]["text"])
    assert found and not set(found.groups()) & {"x.y", "4111 1111 1111 1111", "10.0.0.1", "1984-02-29", "+1 (415) 555-1234"}
    assert rows[2]["text"] == f"again {found[3]}" and (rows[3]["text"], rows[4]["text"]) == (None, "plain")
    assert [rows[i]["n_replaced"] for i in range(1, 5)] == [5, 1, 0, 0]
    pairs = spark.range(100).select(pseudonyms.permuted_digits("key", "n", F.lpad(F.col("id").cast("string"), 2, "0")).alias("p"))
    assert {r["p"] for r in pairs.collect()} == {f"{i:02}" for i in range(100)}
    assert pseudonyms.pseudonymise(odd, "key").where("n_replaced > 0").count() == 0


def test_pseudonyms_of_other_formats(spark):
    # Numbers and addresses made up for the test, or given as examples by their standards.
    texts = ["31/12/1980", "12/31/1980", "+33 1 23 45 67 89", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "123-45-6789",
             "2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:370:7334", "BE68 5390 0754 7034 12", "ID12 4111 1111 1111 1111"]
    stay = ["12:30:45", "std::vector", "DE88 3704 0044 0532 0130 00", "000-12-3456", "+5 10", "31/02/1980", "::", "1:2:3:4:5:6:7:8:9"]
    docs = spark.createDataFrame([(i, f"on {x}, twice {x}.") for i, x in enumerate(texts + stay)], "doc_id bigint, text string")
    made = pseudonyms.pseudonymise(docs, "hidden-key")
    assert "hidden-key" not in made._jdf.queryExecution().toString()
    rows = {r["doc_id"]: r for r in made.collect()}
    found = []
    for i, x in enumerate(texts + stay):
        one, two = re.fullmatch(r"on (.*), twice (.*)\.", rows[i]["text"]).groups()
        assert one == two and (one != x) == (x in texts) and rows[i]["n_replaced"] == 2 * (x in texts), (x, one)
        found.append(one)
    assert int(found[0][:2]) > 12 >= int(found[1][:2]) and re.fullmatch(r"\+33 \d( \d\d){4}", found[2])
    for account in (found[3], found[4], found[8][:-3]):
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert found[4][4:8] == "WEST" and found[8].endswith(" 12") and found[9].startswith("ID12 ")
    assert found[6] == found[7] and re.fullmatch(r"2001:db8(:[0-9a-f]{1,4}){6}", found[6])


def test_hosts_fall_back_on_their_domain(spark):
    urls = [(i, f"http://h{i % 4}.bad.example/{i}") for i in range(80)] + [(i, f"http://w.good.example/{i}") for i in range(80, 160)]
    urls += [(200, "HTTP://New.BAD.example?x"), (201, "http://new.good.example/y#z"), (202, None), (203, "no url"), (204, "http://")]
    pages = spark.createDataFrame(urls, "page_id bigint, url string")
    rules = [("h1.bad.example/", "block"), ("h2.bad.example/", "block"), ("h3.bad.example/", "block"), ("w.good.example/1", "allow"),
             ("h1.bad.example/1", "allow")]
    rows = {r["page_id"]: r for r in hosts.judge_pages(pages, rules).collect()}
    assert (rows[13]["rule"], rows[13]["verdict"]) == ("h1.bad.example/1", "allow")
    assert (rows[200]["host"], rows[200]["path"], rows[200]["rule"]) == ("new.bad.example", "", None)
    assert rows[201]["verdict"] == "allow" and all(rows[i]["host"] == "" for i in (202, 203, 204))
    assert hosts.judge_pages(pages.limit(0), rules).count() == 0
    many = spark.createDataFrame([*rules, *((f"h{i}.other.example/x{i}", "block") for i in range(1000))], "rule string, verdict string")
    assert {r["page_id"]: r for r in hosts.judge_pages(pages, many).collect()} == rows


def test_extra_columns_with_the_names_of_marks_stay(spark):
    # Texts made up for the test.
    names = ["gone", "kept_hash", "kept_digest", "class_id", "n_words", "matches", "language", "language_share", "found", "changed"]
    docs = spark.createDataFrame([(i, prose(i // 2, 40), "en", *names) for i in range(8)],
                                 "doc_id bigint, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    items = spark.createDataFrame([("1", prose(0, 40))], "item_id string, text string")
    for kept, n in ((near.drop_near_duplicates(docs), 4), (exact.drop_duplicates(docs), 4), (overlap.drop_contaminated(docs, items), 6),
                    (language.keep_identified(docs), 8), (pseudonyms.pseudonymise(docs, "key").drop("n_replaced"), 8)):
        assert kept.columns == docs.columns
        assert [tuple(r)[3:] for r in kept.collect()] == [tuple(names)] * n


def test_token_files_round_trip(spark, odd, tmp_path):
    definition = (FOLDER / token_files.TOKENIZER).read_text(encoding="utf-8")
    known = token_files.tokenizer(definition)
    token_files.write_token_files(odd, definition, str(tmp_path / "tokens"))
    found = token_files.read_documents(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    ordered = sorted(ODD, key=lambda row: (row[0] is not None, row[0] or 0))
    start = 0
    for row, (i, text) in zip(found, ordered, strict=True):
        ids = [*known._tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_blocks_share_a_table_and_tell_damage(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    ids = np.random.default_rng(2).zipf(1.3, 5_500) % 1000
    row = {"part": 0, "first": 0, **token_files.coded(ids, 1001)}
    assert len(row["blocks"]) == 6 and (token_files.decoded(row) == ids).all()
    row["blocks"][3]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decoded(row)


def test_chunks_that_end_or_begin_with_line_feeds():
    definition = (FOLDER / token_files.TOKENIZER).read_text(encoding="utf-8")
    texts = ["a b\n", "a \nb", "c d\n\n", "c \n\nd", "e ", " e", "", "x\u3000 y", "x \u3000y", "\x1c z\x1c", "don't 're\n's"]
    known, ranks = token_files.TextTokenizer(definition), bpe.read_ranks(FOLDER / bpe.MULTILINGUAL_RANKS)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={p: i for i, p in enumerate(bpe.ranked_pieces(ranks))})
    for encode, single in ((known.encode, lambda t: known._tokenizer.encode(t, add_special_tokens=False).ids),
                           (bpe.PieceTokenizer(ranks).encode, own.encode_ordinary)):
        ids, ends = encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [single(t) for t in texts]


def test_a_decoder_can_begin_at_any_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 600_000) % 1000
    table = rans.FrequencyTable.of(np.bincount(ids, minlength=1001))
    code, states, starts = rans.encode(ids, table)
    assert len(starts) > 2 and (rans.decode(len(ids), code, states, starts, table, table.slots()) == ids).all()
    step = rans.SEGMENT * rans.lanes_for(len(ids))
    assert (rans.decode(len(ids), code, states, starts, table, table.slots(), range(1, 2)) == ids[step:2 * step]).all()


@pytest.mark.parametrize("block_bytes", [2, 10, 1 << 20])
def test_documents_that_span_blocks_of_flat_files(spark, tmp_path, block_bytes):
    files = {"a": [5, 6, 9, 9, 7, 7, 7, 7, 7, 7, 9, 1], "b": [9], "c": [], "d": [1, 2, 3]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_scan.document_sizes(spark, str(tmp_path), 9, block_bytes=block_bytes).collect()
    assert sorted((r["file"][-1], r["document"], r["start"], r["n_tokens"], r["ended"]) for r in rows) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 6, True), ("a", 3, 11, 1, False),
        ("b", 0, 0, 0, True), ("d", 0, 0, 3, False)]
