"""Operators on texts against plain versions, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from wardlens.llm import bpe, jaccard_join, language, mixing, passages, pii, samples, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, lang=None):
    rows = [(i, t, lang[i] if lang else "en", f"s{i % 3}", 0 if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Made-up texts: null, empty, blank, very long words, copies, near copies, shared passages, several scripts."""
    rng = random.Random(4)
    base = [" ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota".split()) + str(rng.randrange(90)) for _ in range(n)) for n in (60, 80, 120, 200)]
    near = [b.replace(b.split()[7], "changed", 1) for b in base]
    passage = " ".join(f"shared{i}" for i in range(50))
    return [None, "", " \n\t ", "one", "Two  words", "x" * 50_000, "naïve café 北京 ½ 😀 'll x", "a\x00b  c", *base, *base, base[0].upper(),
            *near, passage + " tail", "head " + passage, passage + " " + passage, "ha " * 100]


def test_tokens_equal_the_library_and_decode_back(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    encoded = bpe.encode(table(spark, texts), ranks).checkpoint()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.bytes).decode() for r in bpe.decode(encoded, ranks).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode(table(spark, []), ranks).count() == 0


def plain_components(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").translate(lower))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def chained_texts():
    """Made-up near copies of one text: some far from most others, so that not all link to one document."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(100)]
    out = []
    for n in range(60):
        words = list(base)
        for k in rng.sample(range(100), n % 7):
            words[k] = f"new{n}x{k}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("texts", [odd_texts(), chained_texts(), [None, "", "a"]])
def test_near_duplicates_equal_all_pairs(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(table(spark, texts)).collect()}
    assert got == plain_components(texts)


def test_one_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in plain_components(odd_texts()).values()}


def test_rows_with_null_and_repeated_ids_count_each(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    rows = [(None, one), (None, two), (None, one), (5, three), (5, three), (5, "other words")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    groups = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()]
    assert Counter(groups) == {(None, 56, None): 3, (5, 56, 5): 2, (5, 1, 5): 1}
    kept = jaccard_join.without_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter({(None, one), (None, two), (5, three), (5, "other words")})
    removed = [(r.doc_id, r.n_words, r.n_removed) for r in passages.passage_report(docs).collect()]
    assert Counter(removed) == {(None, 60, 60): 2, (None, 60, 0): 1, (5, 60, 60): 2, (5, 2, 0): 1}
    mixed = {(r.doc_id, r.text) for r in mixing.mixed_documents(docs, share=2.0).collect()}
    assert mixed == set(rows)


def test_repeated_passages_equal_a_plain_count(spark):
    texts = odd_texts()
    words = [WORDS.findall(t or "") for t in texts]
    n = passages.WINDOW_WORDS
    count = Counter(tuple(w[k : k + n]) for w in words for k in range(len(w) - n + 1))
    expected = {}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - n + 1) if count[tuple(w[k : k + n])] > 1 for j in range(n)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passages.passage_report(table(spark, texts)).collect()} == expected


def plain_spans(text):
    """The base kinds by plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    cards = [(m.span(), digits(m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    out += [("card", *at) for at, d in cards if 16 <= len(d) <= 19 and pii.luhn(d)]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return out + [("phone", *m.span()) for m in phones if 8 <= len(digits(m[0])) <= 15]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@+- 25(") for _ in range(rng.randrange(40)))
        assert [s[:3] for s in pii.spans_of(text) if s[0] in pii.BASE_KINDS] == plain_spans(text)


def test_checksums_and_context_decide_added_spans():
    # All numbers are made up or published test values.
    assert [s[0] for s in pii.spans_of("account DE89 3704 0044 0532 0130 00 now")] == ["iban"]
    assert pii.spans_of("account DE88 3704 0044 0532 0130 00 now") == []
    assert [s[0] for s in pii.spans_of("credit card 378282246310005")] == ["short_card"]
    assert pii.spans_of("order 378282246310005") == []
    assert pii.mask("write to ann@mail.example.com or +1 (212) 555-0100.") == "write to <EMAIL> or <PHONE>."


def test_spans_of_a_table(spark):
    rows = {r.doc_id: r for r in pii.span_report(table(spark, [None, "", "9" * 100_000 + "@", "a@b.example 10.0.0.1"])).collect()}
    assert rows[3].n_email == rows[3].n_ip == 1 and rows[3].spans == "email:0:11,ip:12:20"
    assert rows[0].spans == rows[1].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def labelled_texts(n=400):
    """Made-up documents in two invented languages; the toxic ones hold two forms of invented insults."""
    rng = random.Random(1)
    sound = {"en": ["tha", "ing", "ore", "wen", "sto"], "fr": ["eau", "ille", "çon", "qué", "dre"]}
    texts, langs, toxic = [], [], []
    for i in range(n):
        lang = ("en", "fr")[i % 2]
        words = ["".join(rng.choices(sound[lang], k=3)) for _ in range(rng.randrange(8, 120))]
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            words[3], words[6] = (f"grumblo{rng.choice('abcdef')}k" for _ in range(2))
        texts.append(" ".join(words))
        langs.append(lang)
    return texts, langs, toxic


def test_toxic_documents_are_found_among_those_held_out(spark):
    texts, _, toxic = labelled_texts()
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(9999, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_report(table(spark, [*texts, None, ""]), labels).collect()
    assert len(rows) == len(texts) + 2 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < len(texts)]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)


def test_samples_keep_all_words_of_a_long_text(spark):
    letters = "abcdefghijklmnop"
    words = ["".join(letters[n >> k & 15] for k in (0, 4, 8, 12)) for n in range(5000)]
    docs = table(spark, [" ".join(words)]).selectExpr("doc_id id", "text", "lang label")
    assert samples.sample_words(docs, docs.select("id", "label"), 10) == [("en", Counter(words))]


def test_sampled_rows_are_ranked_in_parts(spark):
    labels = spark.range(20_000).selectExpr("id", "id % 3 = 0 label")
    chosen = samples.chosen_rows(labels, 1500)
    hashed = labels.selectExpr("id", "label", "xxhash64(id, 3) h").collect()
    first = [sorted((r.h, r.id) for r in hashed if r.label == label)[:1500] for label in (True, False)]
    assert sorted(r.id for r in chosen.collect()) == sorted(i for rows in first for _, i in rows)
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"row_number\(\) windowspecdefinition\(label#\d+, part#", plan)


def test_languages_of_held_out_documents(spark):
    texts, langs, _ = labelled_texts()
    rows = language.language_report(table(spark, [*texts, None, "", "12 ½ !"], [*langs, None, "en", "fr"])).collect()
    held = [r for r in rows if r.held_out and r.doc_id < len(texts)]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) >= 0.97 * len(held)
    assert {r.lang_pred for r in rows if r.doc_id >= len(texts)} == {"und"}


def test_without_labels_nothing_is_known(spark):
    docs = table(spark, ["some text", None], [None, None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.toxicity_report(docs, labels).collect()} == {0}
    assert {r.lang_pred for r in language.language_report(docs).collect()} == {"und"}
