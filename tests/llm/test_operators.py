"""The corpus operators against plain Python on small made-up texts: nulls, empty and long texts, ties, repeats."""

from __future__ import annotations

import base64
import os
import random
import textwrap
import zlib
from collections import Counter
from importlib import metadata
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boroughlens import session
from boroughlens.llm import bpe, exact_dedup, language, licences, line_dedup, packing, quality, simhash, substring_dedup, url_rules
from boroughlens.llm.components import components

from . import plain

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = [a + b for a in ("ka", "mo", "ri", "tu", "le", "so") for b in ("n", "st", "ra", "p", "", "lo")]
PROSE = """The library opens at nine on weekdays and at ten on Saturdays. Readers may borrow up to six books for
    three weeks, and longer if nobody else has asked for them. Maps, newspapers and the older city records stay in the
    reading room, where a member of staff will fetch them within half an hour. Please leave bags and wet umbrellas in the
    lockers by the stairs. On the second floor there are quiet desks with lamps, a copier that takes coins, and two rooms
    that groups can reserve by telephone. Every Thursday evening a volunteer explains how to trace the history of a house:
    who built it, which families lived there, and what became of the shop on the corner. Children are welcome at any time,
    though the story hour fills quickly when it rains. If a book is lost, tell us soon; most of them turn up behind a sofa,
    and we would rather wait a week than charge you for a new copy. Gifts of old photographs are always gladly accepted,
    above all when somebody still remembers the names of the people in them and the year in which they were taken."""
ODD = [None, "", " \n\t", "one", "One\x0btwo  three\n", "é́ ΣΑΣ İ ' 's 日本語 <|endoftext|>x 😀", "a" * 6000, "x y " * 300]


def sentences(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def corpus() -> dict:
    passage = sentences(99, 60)
    texts = [sentences(i, 20 + 7 * i) for i in range(12)]
    texts += [texts[5], texts[5], texts[6] + " end", f"{texts[7]} {passage} {texts[8][:90]}", f"{passage}\n{texts[9]}", f"{texts[3]} {passage}"]
    return dict(enumerate(texts + ODD))


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns use names that the operators use themselves.
    rows = [(i, t, "k", i % 3) for i, t in corpus().items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, row int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    path = os.path.join(TOKENIZERS, name)
    theirs, encode, decode = Tokenizer.from_file(path), bpe.encoder(path), bpe.decoder(path)
    rnd = random.Random(3)
    noise = ["".join(rnd.choice("ab's \n\tÉé12<|>#́Σσあ¼\x7f\x85\xa0") for _ in range(50)) for _ in range(300)]
    for text in [t or "" for t in corpus().values()] + noise:
        ids = theirs.encode(text, add_special_tokens=False).ids
        ours = encode.encode(text)
        assert np.frombuffer(ours, "<u4").tolist() == ids
        assert decode.decode(ours) == theirs.decode(ids, skip_special_tokens=False)


def test_encoding_with_a_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 5)
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 20)
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    theirs, encode = Tokenizer.from_file(path), bpe.Encoder(path)
    text = " ".join(f"{w} {w.title()}, ({w})" for w in sentences(8, 300).split())
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert len(encode.piece_ids) < 30 and len(encode.word_ids) < 30


def test_long_words_stream_with_bounded_lookahead():
    merges = bpe.encoder(os.path.join(TOKENIZERS, "word_bpe_49k.json")).merges
    symbols = merges.symbols("".join(random.Random(5).choice("etaoin") for _ in range(9000)))
    assert list(merges.transduce(iter(symbols))) == merges.merge(symbols)


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == plain.near_classes(corpus())
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs.union(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})


def test_near_duplicates_with_null_and_repeated_ids(spark):
    texts = [sentences(300 + i, 80) for i in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (9, texts[8])]
    again = [(None, texts[0]), (7, texts[4]), (None, texts[7]), (7, texts[8]), (3, texts[1])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows + again, "doc_id long, text string")).collect()
    ids = [None, 3, None, None, 7, 7, 7, 8, 7]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(zip(ids, texts))


def test_bit_planes_find_every_close_pair():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 2**63, 40, dtype=np.uint64)[rnd.integers(0, 40, 300)] ^ (np.uint64(1) << rnd.integers(0, 64, 300, dtype=np.uint64))
    run = np.repeat([0, 1, 2], [170, 100, 30])
    for radius in (0, 1, 2, 3):
        found = {(int(i), int(j)) for a, b in simhash.near(values, run, radius) for i, j in zip(a, b)}
        want = {(i, j) for i in range(300) for j in range(i + 1, 300) if run[i] == run[j] and int(values[i] ^ values[j]).bit_count() <= radius}
        assert found == want


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    rows = spark.range(30).select(F.expr("shiftleft(1L, cast(id as int))").alias("fingerprint"))  # each two differ in 2 bits
    assert {r.root for r in components(simhash.near_links(rows, 2)).collect()} == {1}


def test_components_of_a_chain(spark):
    links = spark.range(1, 40).select("id", (F.col("id") - 1).alias("b")).union(spark.range(50, 52).select("id", "id"))
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(40)}


def test_exact_duplicates(docs, empty):
    texts = {i: t or "" for i, t in corpus().items()}
    size, last = Counter(texts.values()), {t: i for i, t in sorted(texts.items())}
    rows = exact_dedup.mark_duplicates(docs).collect()
    assert {r.row.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {i: (last[t], size[t], last[t] == i) for i, t in texts.items()}
    assert len({r.class_key for r in rows}) == len(size)
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_quality(docs, empty):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in corpus().items():
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.text_counts(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert all(rows[i].kept for i in range(12)) and not any(rows[i].kept for i in range(18, 26))
    assert quality.keep_good(docs).columns == docs.columns and quality.judge(empty).count() == 0


def test_compression_limits_reject_repetition_and_noise():
    packer = quality.zstandard.ZstdCompressor(level=3)
    assert quality.compression(sentences(1, 3000).encode(), packer)[2]
    assert not quality.compression(b"all of this again and again. " * 400, packer)[2]
    assert not quality.compression(os.urandom(5000), packer)[2]


@pytest.mark.parametrize("width", [64, 76])
def test_compression_limits_reject_base64_in_lines(width):
    packer, rnd = quality.zstandard.ZstdCompressor(level=3), random.Random(width)
    for size in (*range(256, 1024, 64), *range(1024, 4608, 128), 9000, 20000):
        encoded = "\n".join(textwrap.wrap(base64.b64encode(rnd.randbytes(size)).decode(), width))[:size]  # made up for the test
        assert not quality.compression(encoded.encode(), packer)[2], size


def test_compression_limits_keep_short_prose():
    prose = " ".join(line.strip() for line in PROSE.splitlines())
    packer = quality.zstandard.ZstdCompressor(level=3)
    for size in (260, 390, 645, 1030):
        assert len(prose) >= size and quality.compression(prose[:size].encode(), packer)[2], size


def test_repeated_spans(docs, empty):
    rows = {r.row.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    want = plain.repeated_spans(list(corpus().values()))
    assert {i: plain.WORD.findall(rows[i].text) for i in rows} == dict(enumerate(want))
    assert sum(r.n_removed for r in rows.values()) > 200
    assert substring_dedup.cut_repeats(docs).columns == docs.columns and substring_dedup.cut_repeats(empty).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_repeated_spans_of_shuffled_passages(spark, seed):
    rnd = random.Random(seed)
    parts = [sentences(1000 + i, rnd.randint(5, 60)) for i in range(12)] + ["na " * 50]
    texts = [" ".join(rnd.choice(parts) for _ in range(rnd.randint(1, 6))) for _ in range(40)]
    rows = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [plain.WORD.findall(r.text) for r in sorted(rows, key=lambda r: r.row.doc_id)] == plain.repeated_spans(texts)


def test_repeated_spans_give_up_their_anchors(spark, docs):
    def written() -> set:
        return {str(p) for p in Path(session.storage_root(spark).removeprefix("file:")).glob("boroughlens/anchors-*/*.parquet")}

    before = written()
    assert substring_dedup.repeated_windows(docs).count() > 0
    assert sum(spark.read.parquet(p).count() for p in written() - before) == 0


def test_packing(docs, empty):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, capacity=256, with_ids=True).collect()
    ids, places = Tokenizer.from_file(path), {}
    for r in rows:
        own = np.append(ids.encode(corpus()[r.doc_id] or "", add_special_tokens=False).ids, 0).astype("<u4")
        part = own[r.start : r.start + 256].tobytes()
        assert (part, zlib.crc32(part), r.start) == (bytes(r.token_ids), r.ids_crc32, 256 * r.piece)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_plans_fill_sequences():
    for seed in range(30):
        rnd = random.Random(seed)
        counts = {n: rnd.randint(1, 30) for n in rnd.sample(range(1, 101), 40)}
        rows = packing.plan(counts, 100)
        placed, fill = Counter(), Counter()
        for length, first, last, times, sequence, offset in rows:
            for nth in range(last - first + 1):
                placed[length] += 1
                fill[sequence + nth // times] += length
        assert placed == counts and max(fill.values()) <= 100
        assert len(fill) <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + sum(c for n, c in counts.items() if n > 50)


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.net", "/en/x"), ("block", "b.example.net", "/en/"), ("allow", "org", "/fr/")]
    urls = [None, "", "no host", "http://", "http://NET/", "http://a.net", "https://a.Example.net/en/y?q#f", "http://example.net/en/xy", "http://notexample.net/en/",
            "http://c.b.example.net/en/x", "http://b.example.net/en", "http://x.org/fr/", "http://x.org/fr", "a://b://c.net/", "http://x.org/fr/"]
    got = url_rules.judge_urls(spark.createDataFrame([(u, "h") for u in urls], "url string, host string"), rules).collect()
    assert len(got) == len(urls)
    for r in got:
        m = plain.re.search(r"://([^/?#]*)([^?#]*)", r.row.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, action) for action, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, action = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, action)
    assert {r.verdict for r in url_rules.judge_urls(spark.createDataFrame([("http://a.net/",)], "url string"), rules[:1]).collect()} == {"block"}


def test_line_chunks_stay_at_their_first_place(spark):
    block = "\n".join(f"shared line {i} {sentences(i, 6)}" for i in range(40))
    texts = [f"intro {sentences(i, 5)}\n" * (i % 2 + 1) + block + f"\noutro {sentences(50 + i, 5)}" for i in range(4)] + [None, "", "\n\n\n", "\n\n\n"]
    rows = {r.row.doc_id: r for r in line_dedup.drop_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].text == texts[0] and rows[0].n_removed == 0
    for i in (1, 2, 3):
        assert rows[i].n_removed >= 25 and f"outro {sentences(50 + i, 5)}" in rows[i].text
    assert [rows[i].text for i in (4, 5, 6, 7)] == ["", "", "\n\n\n", "\n\n\n"]


def test_short_passages_of_lines_go_wherever_they_begin(spark):
    rnd = random.Random(4)
    passages = [[sentences(rnd.randrange(10**6), 6) for _ in range(n)] for n in range(2, 11) for _ in range(2)]
    texts, left = ["\n".join(f"{sentences(rnd.randrange(10**6), 5)}\n" + "\n".join(p) for p in passages)], []
    for p in passages:
        before, after = ([sentences(rnd.randrange(10**6), 5) for _ in range(rnd.randint(0, 3))] for _ in range(2))
        texts.append("\n".join([*before, *p, *after]))
        left.append(("\n".join(before + after), len(p)))
    texts += ["same\n" * 5 + "end", passages[0][0] + "\nonly one line of it"]
    rows = {r.row.doc_id: r for r in line_dedup.drop_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].text == texts[0]
    assert [(rows[i].text, rows[i].n_removed) for i in range(1, len(passages) + 1)] == left
    assert rows[len(texts) - 2].text == "same\nsame\nend" and rows[len(texts) - 1].text == texts[-1]


def test_repeated_lines_match_a_plain_version(spark):
    # Made-up texts from few lines, so that passages overlap, touch and repeat in one text.
    rnd = random.Random(9)
    stock = [f"line {i} {sentences(i, 3)}" for i in range(25)] + ["", " ", "same"]
    shared = [[rnd.choice(stock) for _ in range(30)] for _ in range(3)]
    texts = []
    for i in range(60):
        own = [f"own {i} {k}" for k in range(rnd.randint(0, 6))]
        at = rnd.randint(0, len(own))
        passage = rnd.choice(shared)[rnd.randint(0, 10):rnd.randint(12, 30)] if i % 3 else rnd.choices(stock, k=rnd.randint(1, 8))
        texts.append("\n".join(own[:at] + passage + own[at:]))
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", texts[1]])] + [(3, texts[3], "again"), (None, texts[4], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    order = sorted({(-1 if i is None else i, t or "") for i, t, _ in rows})
    left = plain.without_repeated_lines([t for _, t in order])
    expected = {(i, t): kept for (i, t), kept in zip(order, left)}
    got = line_dedup.drop_repeated_chunks(docs).collect()
    assert sorted((-1 if r.row.doc_id is None else r.row.doc_id, r.row.line, r.text) for r in got) == sorted(
        (-1 if i is None else i, c, expected[-1 if i is None else i, t or ""]) for i, t, c in rows
    )


def test_line_chunks_resist_shifts():
    lines = [f"{i} {sentences(i, 4)}" for i in range(200)]
    chunks = {tuple(lines[a:a + n]) for a, n in line_dedup.chunk_spans(lines)}
    shifted = ["new", *lines[:90], "inserted", *lines[90:]]
    again = {tuple(shifted[a:a + n]) for a, n in line_dedup.chunk_spans(shifted)}
    assert len(chunks) > 20 and len(chunks & again) > 0.8 * len(chunks)
    assert line_dedup.chunk_spans([]) == []


def test_repeated_lines_of_an_empty_table(empty):
    assert line_dedup.drop_repeated_chunks(empty).count() == 0


def test_languages(spark, docs, empty):
    # Made-up languages with their own syllables.
    def text(kind, seed):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice(kind) for _ in range(3)) for _ in range(30))

    kinds = {"xa": ["ka", "mo", "ri"], "xb": ["the", "ing", "er"], "xc": ["ñu", "ço", "éa"]}
    rows = [(i, text(k, i), name) for i in range(60) for name, k in kinds.items()]
    learned = language.fit(spark.createDataFrame(rows[:120], "doc_id int, text string, lang string"))
    asked = spark.createDataFrame([*rows[120:], (-1, None, "xa"), (-2, "12 !", None)], "doc_id int, text string, lang string")
    for r in language.identify(asked, learned, ("doc_id", "lang")).collect():
        assert r.lang_pred == (r.lang if r.doc_id >= 0 else "und") and 0 <= r.score <= 1
    assert language.identify(empty, learned).count() == 0


def test_no_language_is_known_without_labels(spark, docs, empty):
    for unlabelled in (empty, docs.where("text IS NULL"), docs):
        model = language.fit(unlabelled.withColumn("lang", F.lit(None).cast("string")))
        assert {(r.lang_pred, r.score) for r in language.identify(docs, model).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("prose", [
    "图书馆平日九点开门， 周六十点开门。 读者最多可以借六本书， 期限三周， 如果没有其他人预约， 还可以续借。 地图、 报纸和旧的城市档案留在阅览室里， 工作人员会在半小时内取来。 请把包和湿雨伞放在楼梯旁的柜子里。 二楼有带台灯的安静书桌， 一台投币复印机， 还有两间可以电话预订的小房间。",
    "図書館は平日は九時に、 土曜日は十時に開きます。 本は六冊まで三週間借りることができ、 ほかに希望者がいなければ延長もできます。 地図や新聞、 古い市の記録は閲覧室にあり、 係の者が三十分以内にお持ちします。 かばんや濡れた傘は階段のそばの棚に入れてください。 二階には静かな机と小さな部屋があります。",
    "ห้องสมุดเปิดเก้าโมงในวันธรรมดา และสิบโมงในวันเสาร์ ผู้อ่านยืมหนังสือได้หกเล่ม เป็นเวลาสามสัปดาห์ หากไม่มีผู้อื่นจองไว้ ก็ยืมต่อได้ แผนที่ หนังสือพิมพ์ และเอกสารเก่าของเมือง อยู่ในห้องอ่าน เจ้าหน้าที่จะนำมาให้ภายในครึ่งชั่วโมง โปรดเก็บกระเป๋าและร่มเปียก ไว้ในตู้ข้างบันได",
], ids=["Chinese", "Japanese", "Thai"])
def test_compression_limits_keep_prose_in_other_scripts(prose):
    packer = quality.zstandard.ZstdCompressor(level=3)
    for size in range(90, len(prose) + 1, 10):
        assert quality.compression(prose[:size].encode(), packer)[2], size
    assert not quality.compression((prose * 20).encode(), packer)[2]


def test_languages_whose_texts_repeat(spark):
    # Made-up languages with three distinct texts each, repeated many times.
    kinds = {"xa": "kamori", "xb": "theing", "xc": "sulvet", "xd": "bodnap"}
    texts = {k: [" ".join("".join(random.Random(f"{k}{i}{j}").sample(v, 4)) for j in range(40)) for i in range(3)] for k, v in kinds.items()}
    rows = [(t, k) for k, own in texts.items() for t in own for _ in range(300)]
    learned = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample=2, clusters=5)
    assert Counter(learned.languages) == dict.fromkeys(kinds, 2)
    assert all(learned.predict(t)[0] == k for k, own in texts.items() for t in own)


def test_licences_come_from_the_file_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "code"), ("a/b/c/y.py", None),
             ("a/b/z.py", "code\nLicensed under CC BY-NC 4.0.\ncode"), ("ab/x.py", "a licence to print money and other odd plans"), (None, "x"), ("a/x.py", "code")]
    got = licences.licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.stated_in) for r in got} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"), "a/x.py": ("MIT", "a"), "a/b/c/y.py": ("Apache-2.0", "a/b"),
        "a/b/z.py": ("CC-BY-NC-4.0", "a/b/z.py"), "ab/x.py": (None, None), None: (None, None),
    }
    assert len(got) == len(files)


def test_real_licence_texts_and_headers(spark):
    # Licence files of installed packages, and full texts wrapped anew below a made-up holder.
    installed = {"pytest": "MIT", "urllib3": "MIT", "xxhash": "BSD-2-Clause", "psutil": "BSD-3-Clause", "zstandard": "BSD-3-Clause"}
    want, texts = {}, {}
    for name, licence in installed.items():
        own = next(f for f in metadata.files(name) if f.name.startswith("LICENSE"))
        want[f"{name}/LICENSE"], texts[f"{name}/LICENSE"] = licence, own.read_text()
    for licence, text in licences.TEXTS:
        want[f"{licence}/COPYING"], texts[f"{licence}/COPYING"] = licence, "Copyright 2020 Ann Example\n" + textwrap.fill(text, 60)
    for licence, text in licences.HEADERS:
        header = textwrap.indent(f"Copyright (C) 2021 Ann Example\n\n{textwrap.fill(text, 72)}", "# ", lambda line: True)
        want[f"src/{licence}.py"], texts[f"src/{licence}.py"] = licence, header + "\n\nimport os\n\n" + "print(os.getcwd())\n" * 30
    files = [*texts.items(), *((f"{p.split('/')[0]}/x/code.py", "x = 1") for p in texts if not p.startswith("src/")), ("prose/LICENSE", PROSE)]
    got = {r.path: r.licence for r in licences.licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: got[p] for p in want} == want
    assert all(got[f"{p.split('/')[0]}/x/code.py"] == x for p, x in want.items() if not p.startswith("src/")) and got["prose/LICENSE"] is None
