"""Tokens, packing, pages, toxicity and leaks on made-up rows."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayload.llm import edited_tokens, tokens, toxicity
from quayload.llm.decontaminate import RANK, _buckets, find_leaks, latent_basis
from quayload.llm.packing import pack_sequences
from quayload.llm.pages import extract_text, main_text
from quayload.llm.token_store import EliasFano, read_texts, read_token_file, write_token_file
from quayload.llm.text import words
from quayload.llm.tokens import encode

PARTS = ["the", " a", " ", "  ", "\n", " word", "é", " 123", "'s", "!!", "　", "\xa0", "<|endoftext|>"]


def made_up(rng, n):
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def ids_of(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_encode_equals_the_tokenizer(tokenizer):
    texts = [*made_up(random.Random(1), 200), None, ""]
    ids, bounds = encode(pa.array(texts, pa.string()), tokenizer)
    plain = Tokenizer.from_file(tokenizer)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_together_and_once(tokenizer, monkeypatch):
    plain, asked = Tokenizer.from_file(tokenizer), []

    class Counting:
        def encode(self, text, **options):
            return plain.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokens, "load", lambda path: Counting())
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}x{chr(97 + i // 676)}" for i in range(2000)]
    text = " ".join(words)
    for again in (text, " ".join(reversed(words))):
        ids, _ = encode(pa.array([again]), tokenizer)
        assert ids.tolist() == plain.encode(again, add_special_tokens=False).ids
    assert len(asked) <= 30


def test_elias_fano():
    for values in ([], [0], [0, 0, 5, 5, 900], np.cumsum(np.arange(2000) % 97).tolist()):
        packed = EliasFano.pack(np.array(values, np.int64))
        select = packed.selector()
        assert packed.all().tolist() == values == [select(k) for k in range(len(values))]


def test_token_file_and_packing(spark, tokenizer, tmp_path):
    rows = list(enumerate([*made_up(random.Random(2), 60), None, "", "long text " * 900]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    write_token_file(docs, str(tmp_path / "ids"), tokenizer, block_ids=500)
    want, start = {}, 0
    for i, text in rows:
        want[i] = (start, [*ids_of(tokenizer, text), 0])
        start += len(want[i][1])
    assert {r["id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_file(spark, str(tmp_path / "ids")).collect()} == want
    some = read_texts(spark, str(tmp_path / "ids"), [0, 7, 61, 62, 999]).collect()
    assert {r["id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in some} == {i: want[i] for i in (0, 7, 61, 62)}

    pieces = pack_sequences(docs, tokenizer, size=64).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(texts.setdefault(p["doc_id"], [])) == p["start"]
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {i: ids for i, (_, ids) in want.items()}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 64


def test_edits_count_like_whole_texts(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(edited_tokens, "SEGMENT_CHARS", 12)
    rng, plain = random.Random(3), Tokenizer.from_file(tokenizer)
    for text in made_up(rng, 150):
        cut = edited_tokens.segments(text)
        _, bounds = encode(pa.array(cut, pa.string()), tokenizer)
        counted = edited_tokens.CountedText(cut, np.diff(bounds), tokenizer)
        for new in made_up(rng, 3):
            at, gone = rng.randint(0, len(text) + 2), rng.choice([0, 1, 9, 40])
            text = text[:at] + new[:9] + text[at + gone :]
            counted.edit(at, gone, new[:9])
            assert counted.text == text and counted.n_tokens == len(plain.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(1, "one two", [(3, 4, " three")]), (2, None, None)], "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>")
    got = {r["doc_id"]: r for r in edited_tokens.count_edited(docs, tokenizer).collect()}
    assert (got[1]["tokens_after"], got[1]["chars_after"], got[2]["tokens_after"]) == (2, 9, 0)


def test_page_text(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p><b>First  part<br>goes on<p>Second &lt;one&gt;<div class=comments>Nice!</div></article><footer>&copy;</footer></body>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<![x<p>Only text"), (1, "u", html)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    article = "Head & line\nFirst part goes on\nSecond <one>"
    assert [r["text"] for r in sorted(got, key=lambda r: r["page_id"])] == [article, article, "", "", "Only text"]


def test_density_chooses_the_regions_of_a_page():
    # Made-up pages; the long and the short text differ much in density.
    long, short = "Many words. " * 150 + "End", "Fewer words. " * 20 + "End"
    menu = "<div id=top><a href=/>Home</a> <a href=/x>About us</a></div>"
    pages = {
        f"<body>{menu}<div><section><p>{long}</section><section><p>{short}</section></div>": [long, short],
        f"<body>{menu}<div class='content no-sidebar'><h2>Part</h2><p>{long}</div>": ["Part", long],
        f"<article><header><h1>Title</h1><p>By someone</header><p>{long}</article><div>Elsewhere</div>": ["Title", long],
        f"<article><p>{long}<div><a href=/x>Buy now</a></div><p>{short}</article>": [long, short],
        f"<article><h1><a href=/>Title</a></h1><div><p>{long}</div><div class=comment-list>Nice!</div></article>": ["Title", long],
        f"<div><div><p>{long}</div><div><p>{short}<div>Note</div></div></div>": [long, short, "Note"],
        f"<article><p>{long}</article>{menu}<article><p>{long}</article>": [long, long],
    }
    for html, lines in pages.items():
        assert main_text(html) == "\n".join(lines)
    assert main_text("<div>" * 20_000 + "Deep") == "Deep"


def test_lexicon_matches_misspellings():
    matcher = toxicity.LexiconMatcher(["rotten$", "blargh", "vex$"])
    assert [matcher.edits(w) for w in ("rotten", "roten", "rottenn", "rottens!", "blarghing", "blrghing", "vex", "vexx", "clean", "")] == [0, 1, 1, None, 0, 1, 0, None, None, None]


def test_toxicity_on_held_out_rows(spark):
    # Made-up texts: "blargh" stands for a term of abuse.
    rng = random.Random(4)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(400):
        w = [rng.choice(plain) for _ in range(40)]
        if i % 5 == 0:
            w[rng.randrange(40)] = "blargh" + rng.choice(["", "ing", "ed"])
        rows.append((i, " ".join(w), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (400, None, 0)], "doc_id long, text string, label int")
    labels = docs.selectExpr("doc_id", "label AS toxic").where("doc_id < 300")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 300").collect()
    assert all((r["toxicity"] >= 0.3) == bool(r["label"]) for r in scored)


def test_leaks(spark):
    rng = random.Random(5)
    words = [f"term{i}" for i in range(3000)]
    items = [(k, " ".join(rng.choice(words) for _ in range(30)) + ".") for k in range(5)] + [(5, None), (6, "too short")]
    docs = [(i, " ".join(rng.choice(words) for _ in range(200))) for i in range(60)] + [(60, None), (61, ""), (62, "too short")]
    docs[7] = (7, f"{docs[7][1]} {items[2][1]} {docs[8][1]}")
    changed = items[3][1].split()
    changed[10], changed[20] = "other", "word"
    docs[9] = (9, f"{docs[9][1]} {' '.join(changed)}")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 2), (9, 3)}


def test_short_items_are_found_word_for_word(spark):
    items = [(k, " ".join(f"Item{k}x{i}" for i in range(n))) for k, n in enumerate([4, 5, 9, 14, 15, 14])] + [(6, "Item2x0 " * 6), (7, ""), (8, None)]
    texts = [f"before {text} after" for _, text in items[:7]]
    texts += [items[3][1].replace("x9", "y9"), items[2][1].upper(), items[2][1][:-8], None, "", "few"]
    # An item that runs on into the next document isn't in either.
    texts += [" ".join(items[5][1].split()[:7]), " ".join(items[5][1].split()[7:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 300):
        found = find_leaks(docs, benchmark, item_bytes=size).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (8, 2)}
        assert len(found) == 7


def test_leaks_with_changed_words(spark):
    # Short items with 3 of 16 words changed still have more than 80 % of them in order.
    rng = random.Random(8)
    words = [f"term{i}" for i in range(3000)]
    items = [[rng.choice(words) for _ in range(16)] for _ in range(100)]
    docs = []
    for k, item in enumerate(items):
        changed = list(item)
        for at in rng.sample(range(16), 3):
            changed[at] = f"other{k}"
        docs.append((k, " ".join([*rng.choices(words, k=60), *changed, *rng.choices(words, k=60)])))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found <= {(k, k) for k in range(100)}
    assert len(found) >= 90


def test_latent_basis_comes_from_all_documents(spark):
    rng = np.random.default_rng(1)
    texts = [(" ".join(f"w{i}" for i in rng.zipf(1.5, 20) % 500),) for _ in range(8_000)]
    docs = spark.createDataFrame(texts, "text string")
    frequent = np.concatenate([_buckets(g) for g in words(pa.array([" ".join(f"w{i}" for i in range(1, 30))]), lower=True)])
    # However the documents are dealt to the tasks, the directions are the same.
    one, other = (np.abs(latent_basis(docs.repartition(n))[frequent, :RANK]) for n in (2, 3))
    assert np.allclose(one, other, rtol=1e-3, atol=1e-4 * one.max())
