"""The corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import (common, decontaminate, line_dedup, near_duplicates, packing, personal_data, quality_model,
                          quality_rules, secrets, token_counts, training_order)

SCHEMA = "doc_id bigint, text string, source string, group string, token int"
WORDS = ["alpha", "Beta", "gamma,", "delta", "été", "größe", "x", "42", "über", "end."]


def make(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, f"s{i % 7}" if i % 5 else None, None, i) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 60)) for _ in range(n))


ODD = [None, "", " \n\t ", "a", "word " * 9000, "x\x00y\r\n", "🙂 <|endoftext|> tail", "double  blanks\n\n b "]


def vocabulary(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_empty_table(spark):
    empty = make(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for df in (secrets.find_secrets(empty), personal_data.find_personal_data(empty),
               quality_rules.apply_quality_rules(empty), near_duplicates.near_duplicate_groups(empty),
               decontaminate.find_contamination(empty, bench), line_dedup.remove_boilerplate(empty),
               quality_model.score_quality(empty, labels),
               packing.pack_documents(empty, vocabulary("word_bpe_49k.json")),
               token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.json")),
               training_order.training_shards(empty, vocabulary("byte_bpe_50k.tiktoken"))):
        assert df.count() == 0


def test_token_counts(spark):
    from tokenizers import Tokenizer

    path, texts = vocabulary("byte_bpe_50k.json"), [*ODD, prose(1, 300), "it's  we'll\n 12ab"]
    plain = Tokenizer.from_file(path)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(make(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}


def test_packing_is_gapless_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path, texts = vocabulary("word_bpe_49k.json"), [*ODD, *(prose(k, 3 * k) for k in range(40)), "same", "same"]
    plain, bins, seen = Tokenizer.from_file(path), defaultdict(list), Counter()
    for r in packing.pack_documents(make(spark, texts), path, 128).collect():
        ids = np.array(plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        part = ids[r["start"]:r["start"] + r["length"]]
        assert (r["start"], r["ids_crc32"]) == (128 * r["piece"], zlib.crc32(part.tobytes()))
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
        seen[r["doc_id"]] += r["length"]
        assert seen[r["doc_id"]] <= len(ids)
    assert set(seen) == set(range(len(texts)))
    for places in bins.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        assert sum(n for _, n in places) <= 128
    assert len(bins) <= 1.02 * sum(seen.values()) / 128 + 1


def test_dominance_reduction_loses_no_optimum():
    def fewest(items, capacity):
        best = [len(items)]

        def place(k, rooms):
            if len(rooms) >= best[0]:
                return
            if k == len(items):
                best[0] = len(rooms)
                return
            for i in range(len(rooms)):
                if rooms[i] >= items[k]:
                    place(k + 1, [*rooms[:i], rooms[i] - items[k], *rooms[i + 1:]])
            place(k + 1, [*rooms, capacity - items[k]])

        place(0, [])
        return best[0]

    pick = random.Random(3)
    for _ in range(150):
        items = sorted((pick.randint(1, 12) for _ in range(pick.randint(1, 8))), reverse=True)
        left = dict(Counter(items))
        fixed = sum(n for _, n in packing.reduce_by_dominance(left, 12))
        rest = sorted((x for x, n in left.items() for _ in range(n)), reverse=True)
        assert fixed + fewest(rest, 12) == fewest(items, 12)


def test_training_order_round_trip(spark):
    path, texts = vocabulary("byte_bpe_50k.tiktoken"), [*ODD, *(prose(k, 50) for k in range(30))]
    for total in (1, 2, 3, 100, 1025):
        assert sorted(training_order.feistel_slots(np.arange(total), total, 9)) == list(range(total))
    shards = training_order.training_shards(make(spark, texts), path, 64, per_shard=50)
    rows = sorted(shards.collect())
    assert [r["first_slot"] for r in rows] == [50 * k for k in range(len(rows))]
    assert all(len(r["data"]) == r["n_sequences"] * r["stride"] for r in rows)
    encode = training_order._encoder(path).encode_ordinary
    want = Counter(t for text in texts for t in encode(text or ""))
    got = Counter(t for r in rows for t in np.frombuffer(r["data"], "<u2").tolist())
    del got[training_order.END]
    assert got == want
    assert {i for r in rows for owners in r["doc_ids"] for i in owners} == set(range(len(texts)))
    data = b"".join(r["data"] for r in rows)
    rest = training_order.read_from(shards, 73, per_shard=50).collect()
    assert b"".join(r["data"] for r in rest) == data[73 * 128:]


def test_each_sequence_lies_in_its_slot(spark):
    path, texts = vocabulary("byte_bpe_50k.tiktoken"), [*ODD, *(prose(k, 50) for k in range(30))]
    docs = make(spark, texts).coalesce(1)
    encode = training_order._encoder(path).encode_ordinary
    stream = [t for text in texts for t in [*encode(text or ""), training_order.END]]
    stream += [training_order.END] * (-len(stream) % 64)
    want = np.array(stream, "<u2").reshape(-1, 64)
    data = b"".join(r["data"] for r in sorted(training_order.training_shards(docs, path, 64, per_shard=50).collect()))
    slots = training_order.feistel_slots(np.arange(len(want)), len(want), training_order.KEY)
    assert (np.frombuffer(data, "<u2").reshape(-1, 64)[slots] == want).all()


def test_packed_ids_come_back():
    pick = np.random.default_rng(2)
    common = pick.permutation(2**16).astype(np.uint16)
    ids = np.concatenate([[0, 65_535], pick.integers(0, 2**16, 500)]).astype(np.uint16)
    assert training_order.unpack_ids(training_order.pack_ids(ids, np.argsort(common)), len(ids), common) == ids.tobytes()


def test_folders_are_named_as_in_spark(scratch):
    for folder in (scratch, f"file:{scratch}", f"file://{scratch}", os.path.relpath(scratch)):
        files, path = training_order.open_folder(folder)
        assert files.type_name == "local" and os.path.samefile(path, scratch)


def test_shard_files_hold_the_training_order(spark, scratch):
    path, docs = vocabulary("byte_bpe_50k.tiktoken"), make(spark, [*ODD, *(prose(k, 50) for k in range(30))])
    want = [r["data"] for r in sorted(training_order.training_shards(docs, path, 64, per_shard=50).collect())]
    for _ in range(2):
        files = sorted(training_order.write_shard_files(docs, path, f"{scratch}/shards", 64, per_shard=50).collect())
        assert sorted(os.listdir(f"{scratch}/shards")) == [r["file"] for r in files]
        assert [open(f"{scratch}/shards/{r['file']}", "rb").read() for r in files] == want
    assert [(r["first_slot"], r["n_sequences"] * r["stride"]) for r in files] == [
        (50 * k, len(data)) for k, data in enumerate(want)]
    assert training_order.write_shard_files(docs.limit(0), path, f"{scratch}/none").count() == 0


def test_stored_documents_become_shard_files(spark, scratch):
    path, docs = vocabulary("byte_bpe_50k.tiktoken"), make(spark, [*ODD, *(prose(k, 50) for k in range(30))])
    docs.write.parquet(f"{scratch}/documents.parquet")
    files = training_order.run_training_shards(spark, scratch, os.path.dirname(path)).collect()
    assert files and all(os.path.getsize(r["file"].removeprefix("file:")) == r["n_sequences"] * r["stride"] for r in files)
    assert {i for r in files for owners in r["doc_ids"] for i in owners} == set(range(len(ODD) + 30))


def test_secrets(spark):
    # Made-up credentials for this test.
    texts = [*ODD, 'é PassWord = "abc123xyz" and token:short', "token=token : abcdef", "AKIA" + "A1" * 9 + " " + "0a" * 12,
             "secret=" + "f" * 30 + " api_key: '" + "q" * 8, " ".join("token=abcdef%d" % k for k in range(600))]
    got = {r["doc_id"]: r for r in secrets.find_secrets(make(spark, texts)).collect()}
    first = len(ODD)
    assert got[first]["spans"] == "assign:2:23"
    assert got[first + 1]["spans"] == ""
    assert got[first + 2]["spans"] == "access:0:22,hex:23:47"
    assert got[first + 3]["spans"] == "assign:0:37,hex:7:37,assign:38:56"
    assert got[first + 4]["n_assign"] == 600
    at = texts[-1].index("abcdef599") - 6
    assert got[first + 4]["spans"].endswith(f"assign:{at}:{at + 15}")
    assert all(got[i]["spans"] == "" for i in range(first))


def test_secret_candidates_are_the_intersected_postings(spark):
    # Made-up credentials for this test.
    texts = [*ODD, "Token: abcdefgh", "tok oke ken", "to ken oken", "akia AKIA", "xoxb-1234567890", "xox a-", "-----BEGIN PRIVATE KEY-----"]
    queries = {k: q for k, r in enumerate(secrets.RULES) if (q := secrets.trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for ts in clause for t in ts} | {f"{k:03}" for k in range(90)})
    postings = secrets.trigram_index(make(spark, texts), trigrams)
    lower = [(t or "").lower() for t in texts]
    assert sorted(map(tuple, postings.collect())) == sorted((t, i) for i, text in enumerate(lower) for t in trigrams if t in text)

    want = {}
    for i, text in enumerate(lower):
        maybe = {k: all(any(all(t in text for t in ts) for ts in clause) for clause in q) for k, q in queries.items()}
        if any(maybe.values()):
            want[i] = {f"maybe{k}": held for k, held in maybe.items()}
    got = {r["doc_id"]: r.asDict() for r in secrets.candidates(postings, secrets.RULES).collect()}
    assert {i: {k: v for k, v in r.items() if k != "doc_id"} for i, r in got.items()} == want


def test_secrets_of_rows_that_share_or_lack_an_id(spark):
    # Made-up credentials for this test.
    rows = [(1, "token=abcdefgh"), (1, "nothing"), (None, "token=abcdefgh"), (None, None), (1, "token=abcdefgh")]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r["doc_id"]), r["spans"]) for r in got) == [
        ("1", ""), ("1", "assign:0:14"), ("1", "assign:0:14"), ("None", ""), ("None", "assign:0:14")]


def test_personal_data():
    # Made-up contact data for this test.
    spans = personal_data.find_spans("mail a.b@c.de, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 call +49 (30) 1234567 "
                                     "IBAN DE89 3704 0044 0532 0130 00 x@y@z.org")
    assert [s[0] for s in spans] == ["email", "email", "ip", "card", "phone", "iban"]
    assert personal_data.find_spans("a" * 200_000 + "1" * 200_000 + "." * 1000) == []
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up contact data for this test.
    parts = ["a.b@c.de", "x@y@z.org", "@", "me@host", "10.0.0.25", "1.2.3.256", "1.2.3.4.5.6.7.8", "007.1.1.1", "+49 (30) 123-4567",
             "+1", "+123456789012345678", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559 12", "é🙂", "\n", "x"]
    pick = random.Random(8)
    texts = [*ODD, *parts, *(pick.choice(["", " ", ", "]).join(pick.choices(parts, k=12)) for _ in range(150))]

    def digits(found):
        return "".join(re.findall("[0-9]", found))

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda f: 16 <= len(digits(f)) <= 19 and luhn(digits(f))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda f: 8 <= len(digits(f)) <= 15)]
    for r in personal_data.find_personal_data(make(spark, texts)).collect():
        found = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[r["doc_id"]] or "") if holds(m[0])]
                 for kind, pattern, holds in kinds]
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [len(f) for f in found]
        assert r["base_sha256"] == hashlib.sha256(",".join(sum(found, [])).encode()).hexdigest()
        assert len(r["scores"]) == len([x for x in r["spans"].split(",") if x])


def test_context_words_count_only_as_whole_words():
    # Made-up contact data for this test.
    def score(text):
        return personal_data.find_spans(text)[0][3]

    alone = score("+49 30 1234567")
    assert score("hotel +49 30 1234567 recall") == alone < score("Tel. +49 30 1234567") == score("+49 30 1234567, please CALL")
    edge = personal_data.REACH
    assert score("+49 30 1234567" + " " * (edge - 3) + "tellers") == alone == score("hotel" + " " * (edge - 3) + "+49 30 1234567")
    assert score("+49 30 1234567" + " " * edge + "call") == alone


def test_account_numbers_end_where_their_country_says():
    # Made-up payment details for this test.
    spaced, plain = "DE89 3704 0044 0532 0130 00", "DE89370400440532013000"
    for before, number, after in (("", spaced, " BIC COBADEFF"), ("", plain, " EUR 250"), ("REF AT12 3456 ", spaced, ""),
                                  ("", "NO93 8601 1117 947", " NOK 1200 KID 42"), ("", plain, f" {'A1' * 8}")):
        spans = [s[1:3] for s in personal_data.find_spans(before + number + after) if s[0] == "iban"]
        assert spans == [(len(before), len(before + number))]
    assert personal_data.accounts(f"{plain}0 {plain[:-1]} {plain[:-1]}1") == []


def test_quality_rules():
    clean = "\n".join(prose(k, 14) + "." for k in range(5))
    assert quality_rules.measure(clean)[-2:] == (False, True)
    noise = clean.replace(" ", "### ")
    assert quality_rules.measure(noise)[-2:] == (False, False)
    assert quality_rules.measure("")[-2:] == (True, False)
    assert quality_rules.repeated_words("a b c d e f a b c d e".encode().split()) == 10
    assert quality_rules.clean_text("Home | News | About | Shop\nA line that stays here.") == "A line that stays here."


def test_quality_rules_judge_the_cleaned_text():
    # Made-up pages: a menu or a noisy line pads a text that is too short or repeats itself.
    short = "Only these nine words of real text are left."
    assert quality_rules.measure(f"Home | News | About\n{short}")[-2:] == (False, False)
    twice = "This passage of six words repeats.\n"
    rest = " ".join(f"word{k}" for k in range(40)) + ".\n"
    noise = " ".join(f"item{k}" for k in range(30))
    assert quality_rules.measure(twice * 2 + rest + noise)[-2:] == (False, False)
    assert quality_rules.measure(twice + rest + noise)[-2:] == (False, True)


def test_quality_measures_equal_brute_force(spark):
    pick = random.Random(4)
    lines = ["one two three four five", "a#b $ 5% | <x>", "", " \t", "é🙂 über", "one two three four five ", "Home | News"]
    texts = [*ODD, *("\n".join(pick.choices(lines, k=pick.randint(1, 9))) for _ in range(80)), prose(2, 400)]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(make(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^ \t-\r]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        full = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_near_duplicates(spark):
    base = prose(5, 200).split()
    copies = [" ".join(base[:k] + ["new%d" % k] + base[k + 1:]) for k in range(0, 200, 9)]
    chain = [" ".join(base[3 * k:120 + 3 * k]) for k in range(20)]
    texts = [*ODD, *copies, copies[0], *chain, *(prose(k, 60) for k in range(30)), "two words", "TWO words"]
    sets = [set(near_duplicates.shingle_set(t, 5).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(make(spark, texts)).collect()}
    assert got == dict(enumerate(label))


def test_near_duplicates_of_rows_that_share_an_id(spark):
    first, second = prose(51, 80), prose(52, 80)
    rows = [(7, first), (7, second), (8, first + " tail"), (9, second + " tail"), (9, None), (5, prose(53, 80)), (7, first)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(5, 5), (7, 7), (7, 7), (7, 7), (8, 7), (9, 7), (9, 9)]


def test_near_duplicates_that_share_a_very_frequent_passage(spark):
    # Every document holds the same words and two of its own; neighbours in the chain are similar, most others too.
    passage = prose(54, 60)
    texts = [f"{passage} own{k} own{k + 1}" for k in range(5200)] + [prose(k, 40) for k in range(5)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(make(spark, texts)).collect()}
    assert found == {i: 0 if i < 5200 else i for i in range(len(texts))}


def test_connected_components(spark):
    pick = random.Random(2)
    edges = [(pick.randint(0, 80), pick.randint(0, 80)) for _ in range(60)] + [(k, k + 1) for k in range(100, 130)]
    label = {x: x for e in edges for x in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    rows = common.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in rows} == {x: y for x, y in label.items() if any(a != b and x in (a, b) for a, b in edges)}


def test_shingles_are_counted_in_all_documents(spark):
    docs = make(spark, ["one two three four", None, *["x one two three"] * 60])
    bench = spark.createDataFrame([(1, "one two three four")], "item_id bigint, text string")
    wanted = common.staged(decontaminate.item_shingles(bench, 10, 3).select("size", "shingle").distinct(), "wanted")
    words = docs.select("doc_id", decontaminate.words_of(docs["text"]).alias("words"))
    assert sorted(r["seen"] for r in decontaminate.shingle_counts(words, wanted).collect()) == [1, 61]


def test_contamination(spark):
    items = [(1, prose(70, 14)), (2, "only three words"), (3, None), (4, "!!"), (5, prose(71, 30)), (5, prose(71, 30)), (6, "solo")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    part = " ".join(items[4][1].split()[4:17])
    texts = [*ODD, items[0][1].upper().replace("É", "é").replace("Ö", "ö").replace("Ü", "ü"), "and ONLY three, words!",
             "solo", prose(72, 5) + " " + part + " " + part, " ".join(items[4][1].split()[:9]), prose(73, 80)]

    def words(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return "".join(c if c.isascii() and c.isalnum() or c > "\x7f" else " " for c in folded).split(" ")

    want = {}
    for i, text in enumerate(texts):
        found, hit, from_items = [w for w in words(text) if w], set(), set()
        for item, passage in items:
            passage = [w for w in words(passage) if w]
            n = min(10, len(passage))
            windows = {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)} if n else set()
            for k in range(len(found) - n + 1):
                if tuple(found[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    from_items.add(item)
        want[i] = (len(found), len(hit), len(from_items))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"])
           for r in decontaminate.find_contamination(make(spark, texts), bench).collect()}
    assert got == want


def test_line_deduplication(spark):
    notice, local = "This notice stands on very many sites.", "This line stands on two sites only."
    texts = [*ODD, *(f"{prose(k, 12)}\n{notice}\n{prose(k + 50, 12)}" for k in range(20)),
             *(f"{prose(k, 12)}\n{local}" for k in range(2)), notice, f"{notice}\n{notice}\nOwn text."]
    got = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(make(spark, texts)).collect()}
    first = len(ODD)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [line for line in lines if line != notice or i == first]
        assert got[i]["text"] == (None if text is None else "\n".join(left))
        assert got[i]["n_lines_removed"] == len(lines) - len(left)


def test_line_deduplication_on_windows_line_ends_and_its_own_output(spark):
    notice = "This notice stands on eight sites."
    rows = [(i, f"own text {i} of this document here\n{notice}" + "\r" * (i % 2), f"s{i}", "mine", "left", 5, "x") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _listed string, left string, listed int, doc string")
    once = line_dedup.remove_boilerplate(docs)
    assert once.columns == [*docs.columns, "n_lines_removed"]
    assert [r["n_lines_removed"] for r in once.orderBy("doc_id").collect()] == [0] + [1] * 7
    assert {tuple(r)[3:7] for r in once.collect()} == {("mine", "left", 5, "x")}
    again = line_dedup.remove_boilerplate(once)
    assert again.columns == once.columns and {r["n_lines_removed"] for r in again.collect()} == {0}


def test_quality_model_on_held_out_rows(spark):
    texts = [prose(k, 40) + "." if k % 3 else " ".join(w + "###" for w in prose(k, 40).split()) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(9999, 1), (5, None)],
                                   "doc_id bigint, quality int")
    rows = quality_model.score_quality(make(spark, [*texts, *ODD]), labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) == 400 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in held) >= 0.98 * len(held) > 40


def test_quality_model_learns_from_every_label_in_blocks(spark):
    texts = [prose(k, 40) + "." if k % 3 else " ".join(w + "###" for w in prose(k, 40).split()) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)], "doc_id bigint, quality int")
    rows = quality_model.score_quality(make(spark, texts), labels, block_rows=80).collect()
    held = [r for r in rows if r["held_out"]]
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in held) >= 0.98 * len(held) > 40

    width = len(quality_model.FEATURES)
    bases = set()
    for turned in (None, 0, 7, 19):
        known = spark.createDataFrame([(k, [float(k % 5)] * width, int(k % 2 == 0) if k != turned else k % 2)
                                       for k in range(20)], "doc_id bigint, features array<double>, quality int")
        bases.add(round(quality_model.learn(known, block_rows=5).base, 9))
    assert len(bases) >= 3 and quality_model.learn(known.limit(0)).base == 0
