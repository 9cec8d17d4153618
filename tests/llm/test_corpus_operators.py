"""The text operators against plain versions, on small made-up documents with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import decontamination, documents, exact_dedup, language_id, line_dedup, near_duplicates, pii_surrogates, repeated_passages, source_mix, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, KEPT string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijkléß") for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines and passages; null, empty and long texts; columns named like results."""
    base, notice, passage = prose(1, 120), "This NOTICE is on many pages", prose(2, 60)
    near = base.split()
    near[60] = "changed"
    texts = [
        None, "", " ", base, base.upper(), base, " ".join(near), f"{notice}\n{prose(3, 30)}\n {notice.lower()}\t", f"{notice}\nshort\n",
        f"{prose(4, 20)}\n{notice}", f"{prose(5, 40)} {passage} {prose(6, 40)}", f"{passage}. {prose(7, 25)}", prose(8, 40_000), "Ünï-code €", "a b",
    ]
    return [(i, t, ["en", None][i % 2], ["web", "books", None][i % 3], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert len(found) == df.count()
    return found


@pytest.mark.parametrize("fields", [exact_dedup.FIELDS, ((3, 2), (5, 2))])
def test_exact_groups_hold_even_if_fingerprints_clash(docs, rows, fields):
    found = by_id(exact_dedup.exact_groups(docs, fields))
    for i, text, *_ in rows:
        same = [j for j, other, *_ in rows if lower(other) == lower(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))


def test_chunk_shares_add_up_to_the_whole_texts_fingerprint():
    data = random.Random(0).randbytes(1000)
    for prime, base in exact_dedup.FIELDS:
        whole = sum(b * pow(base, len(data) - 1 - i, prime) for i, b in enumerate(data)) % prime
        parts = [(data[:300], 700), (data[300:301], 699), (data[301:], 0)]
        assert sum(exact_dedup.chunk_share(c, after, prime, base) for c, after in parts) % prime == whole


def test_repeated_rows_and_rows_without_id(spark, rows):
    docs = spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)
    assert by_id(exact_dedup.exact_groups(docs)).keys() == {r[0] for r in rows}
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({lower(r[1]) for r in rows})


def test_repeated_lines(docs, rows):
    found, white = by_id(line_dedup.drop_repeated_lines(docs)), " \t\n\x0b\x0c\r"
    lines = {i: (text or "").split("\n") for i, text, *_ in rows}
    holders = {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(lower(line.strip(white)), set()).add(i)
    for i, own in lines.items():
        kept = [x for x in own if len(k := lower(x.strip(white))) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 50])
def test_benchmark_overlap(spark, docs, rows, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    words = rows[3][1].split()
    items = [(7, " ".join(words[5:30])), (12, "A, B!"), (3, ""), (None, "a b"), (4, None), (5, " ".join(words[20:35])), (5, prose(9, 14))]
    found = by_id(decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")))
    for i, text, *_ in rows:
        own, hit, names = WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            w = WORD.findall(lower(passage)) if item is not None else []
            n = min(13, len(w))
            for window in {tuple(w[a : a + n]) for a in range(len(w) - n + 1)} if w else ():
                for a in range(len(own) - n + 1):
                    if tuple(own[a : a + n]) == window:
                        hit.update(range(a, a + n))
                        names.add(item)
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(own), len(hit), names)
        assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_near_duplicates_equal_all_pairs(docs, rows):
    found, sets = by_id(near_duplicates.near_duplicate_classes(docs)), {}
    for i, text, *_ in rows:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(len(w) - 4, 1))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert all(found[i].class_id == found[j].class_id for i in links for j in links[i])
    assert found[6].class_id == found[3].class_id == 6 and found[0].class_id == 0


def test_sifting_keeps_every_wanted_row_and_few_others(spark):
    ids = spark.range(-5000, 5000).selectExpr("id as doc_id", "'x' as text")
    wanted = spark.range(-5000, 5000, 7).selectExpr("id as text_id")
    found = {r.doc_id for r in documents.sifted(ids, "doc_id", wanted).collect()}
    assert set(range(-5000, 5000, 7)) <= found and len(found) < 1500
    assert documents.sifted(ids, "doc_id", wanted.limit(0)).isEmpty()


def test_blocks_find_the_links_that_one_place_finds(docs, monkeypatch):
    whole = by_id(near_duplicates.near_duplicate_classes(docs))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 1)
    assert by_id(near_duplicates.near_duplicate_classes(docs)) == whole


def test_repeated_passages(docs):
    found = by_id(repeated_passages.repeated_passages(docs))
    assert found.keys() == {3, 5, 6, 10, 11}  # upper-case É and SS are other letters, so text 4 shares no long run
    assert [(x["start"], x["end"]) for x in found[10].passages] == [(40, 100)]
    assert (found[10].n_repeated, found[11].n_repeated, found[11].passages[0]["start"]) == (60, 60, 0)


def test_passages_that_end_in_a_frequent_run_equal_all_pairs(spark):
    """Made-up texts with 45 words in common; some pairs share the 12 words before these, too."""
    notice = prose(1, 45)
    texts = [f"{prose(100 + i, 20)} {prose(1000 + i % 100 if i < 120 else 2000 + i, 12)} {notice} {prose(3000 + i, 9)}".split() for i in range(300)]
    texts += [[*prose(5000 + i, 5).split(), *texts[i % 3][: 52 + i], *prose(6000 + i, 30).split()] for i in range(9)]
    holders = {}
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at : at + 50]), set()).add(i)
    shared = {}
    for i, words in enumerate(texts):
        if own := {at + k for at in range(len(words) - 49) if len(holders[tuple(words[at : at + 50])]) > 1 for k in range(50)}:
            shared[i] = own
    found = by_id(repeated_passages.repeated_passages(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")))
    assert {i: {k for x in r.passages for k in range(x.start, x.end)} for i, r in found.items()} == shared
    assert len(shared) >= 40


def test_source_mix(docs, rows):
    found = by_id(source_mix.mixed_sizes(docs, block_words=50))
    again = by_id(source_mix.mixed_sizes(docs.repartition(2), block_words=50))
    assert found == again and found.keys() == {r[0] for r in rows}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    assert all(found[i]["size"] == n and found[i].taken <= 3 * n for i, n in sizes.items())
    for source in ("web", "books", None):
        own = [found[r[0]] for r in rows if r[3] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size
    assert sum(r.taken for r in found.values()) == pytest.approx(sum(sizes.values()), abs=2)


def test_token_counts_equal_the_librarys(docs, rows, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = by_id(token_counts.token_counts(docs, path))
    assert all(found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids) for i, text, *_ in rows)
    counter, r = token_counts.TokenCounter(library.to_str()), random.Random(0)
    for _ in range(3000):
        text = "".join(r.choice([*" \t\n\x1c\x85 az'st01.é²½中😀ﬀ", "<|endoftext|>"]) for _ in range(r.randint(1, 12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.fit_languages(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").where("lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.97 * len(found)
    assert [model.predict(x)[:2] for x in (None, "", "123 !")] == [("und", 0.0)] * 3
    assert language_id.codewords(9).shape[0] == 9


def test_toxic_sentences_are_learned_from_documents(spark):
    """Made-up insults in one sentence of some documents."""
    r = random.Random(0)
    plain = [prose(i, 8) + ". " + prose(-i, 8) + "." for i in range(200)]
    rows = [(i, t + (" You zzfool and qqpest!" if i % 4 == 0 else "")) for i, t in enumerate(plain)]
    r.shuffle(rows)
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "x") for i in range(150)] + [(None, 1, ""), (3, None, "")], "doc_id long, toxic int, text string")
    found = by_id(toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)))
    assert all((found[i].score >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(200)) and found[900].score < toxicity.THRESHOLD
    text = dict(rows)[160]
    assert ["zzfool" in text[s["start"] : s["end"]] for s in found[160].sentences] == [True]


def test_telling_words_do_not_depend_on_how_documents_are_dealt(spark):
    """Made-up insults; the other words are as frequent in toxic documents as elsewhere."""
    rows = [(f"plain{i % 10:02} words{i % 7}" + (" zzfool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    for tasks in (1, len(rows)):
        labelled = spark.createDataFrame(spark.sparkContext.parallelize(rows, tasks), "text string, toxic int")
        assert set(toxicity._telling(labelled, 100)) == {b"zzfo", b"zzfoo", b"zzfool"}


def test_surrogates_keep_kind_and_identity(spark):
    """Made-up people and numbers."""
    text = "Mr. John Doe (jd.7@mail.example.com, +1 (212) 555-0101, 10.1.2.3) pays by 4111 1111 1111 1111. Later Doe wrote from JD.7@mail.example.com."
    docs = spark.createDataFrame([(1, text), (2, "Doe and version 1.2 in 2024"), (3, None)], "doc_id long, text string")
    found = by_id(pii_surrogates.replace_pii(docs, "key"))
    new = found[1].text
    assert not re.search(r"John|Doe|jd\.7|555-0101|10\.1\.2\.3|4111 1111", new, re.IGNORECASE) and new.startswith("Mr. ")
    assert new.split()[1] in pii_surrogates.GIVEN_NAMES["male", "latin"] and new.split()[2] == re.search(r"Later (\S+)", new)[1]
    assert len(set(re.findall(r"[\w.]+@[\w.]+example", new))) == 1
    assert found[2].text == "Doe and version 1.2 in 2024" and found[3].text is None
    phones = {pii_surrogates.surrogate("key", "phone", f"555-{i:04}") for i in range(3000)}
    assert len(phones) == 3000 and all(re.fullmatch(r"\d{3}-\d{4}", x) for x in phones)
    card = pii_surrogates.surrogate("key", "card", "4111111111111111")
    assert card[0] == "4" and pii_surrogates._luhn(card) == 0


def test_names_of_all_scripts_are_replaced():
    """Made-up people."""
    names = ["Παπαδόπουλος", "محمود", "כהן", "李明", "たなか", "タナカ", "김철수", "Ørsted", "Коваль", "Ed"]
    for name in names:
        text = f"Mr. {name} pays."
        assert [text[a:b] for a, b, _ in pii_surrogates.entities(text)] == [name]
        assert all(pii_surrogates.surrogate(str(key), "name", name) != name for key in range(300))
    assert len(pii_surrogates.entities("Mr. 李明 pays. 昨天李明说")) == 2
    two = {pii_surrogates.surrogate("key", "name", a + b) for a in "אבגד" for b in "אבגד"}
    assert len(two) == 16


def test_national_phone_numbers():
    """Made-up numbers."""
    phones = ["(212) 555-0187", "212-555-0187", "212.555.0187", "212 555 0187", "912 345 678", "612 34 56 78", "91 234 56 78", "(11) 91234-5678"]
    for phone in phones:
        text = f"In 2024, call {phone}, or write."
        assert [(text[a:b], kind) for a, b, kind in pii_surrogates.entities(text)] == [(phone, "phone")]
    text = "Call 1-800-555-0199."
    assert [text[a:b] for a, b, _ in pii_surrogates.entities(text)] == ["800-555-0199"]
    for text in ("2024-05-17", "17.05.2024", "version 3.11.2", "1 912 345 678 people", "912 345 678 901", "12 345 678", "912,345,678.50", "1234567890", "(2019) 572-5780", "pages 212-555", "978-3-16-148410-0"):
        assert pii_surrogates.entities(text) == [], text


def test_empty_tables(empty, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels, benchmark = (spark.createDataFrame([], f"{x}, text string") for x in ("doc_id long, toxic int", "item_id long"))
    results = [
        exact_dedup.exact_groups(empty), line_dedup.drop_repeated_lines(empty), decontamination.benchmark_overlap(empty, benchmark),
        near_duplicates.near_duplicate_classes(empty), repeated_passages.repeated_passages(empty), source_mix.mixed_sizes(empty),
        token_counts.token_counts(empty, path), language_id.identify_languages(empty, language_id.fit_languages(empty)),
        toxicity.toxicity_scores(empty, toxicity.fit_toxicity(empty, labels)), pii_surrogates.replace_pii(empty, "key"),
    ]
    assert [df.count() for df in results] == [0] * 10


def test_digest_of_text_is_the_usual_one(spark, data_root):
    from ledgerlens.llm.queries import exact_duplicate_documents

    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    assert all(r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest() for r in exact_duplicate_documents(spark, tables).collect())
