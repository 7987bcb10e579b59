"""Corpus operators against brute force, library results and exact round trips, on rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fermata.llm import hosts, jaccard, lines, links, quality, secrets, templates, token_ids, toxicity, unigram, vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
DOC = "doc_id long, text string, lang string, features string"
ODD = [None, "", " ", "\n\n\n", "a", "It's THE end, 3.5 km. <|endoftext|>!!", "é É J̌ ΣΑΣ 日本 🎉", "x" * 3000, "two  spaces \x0b\t end "]


def prose(seed, n=120):
    rng = random.Random(seed)
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv".split()) + str(rng.randrange(50)) for _ in range(n)]


def rows_of(df, *columns):
    return sorted(df.select(*columns).collect(), key=str)


def test_components_are_the_smallest_reachable_nodes(frame):
    pairs = [(9, 8), (8, 7), (7, 1), (5, 5), (4, 3), (3, 4), (20, 9)] + [(100, i) for i in range(101, 140)]
    got = dict(map(tuple, links.components(frame(pairs, "a long, b long")).collect()))
    assert got == {7: 1, 8: 1, 9: 1, 20: 1, 4: 3, **{i: 100 for i in range(101, 140)}}
    assert links.components(frame([], "a long, b long")).count() == 0


def test_similar_documents_equal_brute_force(frame):
    texts = []
    for seed in range(12):
        base = prose(seed)
        for edits in range(8):  # from exact copies to copies below the threshold
            own = list(base)
            for i in range(edits):
                own[(i * 17 + seed) % len(own)] = f"new{edits}{i}"
            texts.append(" ".join(own).upper() if edits == 2 else " ".join(own))
    texts += ODD + ["three words only", "Three Words ONLY"]
    got = jaccard.similar_documents(frame([(i, t, "en", "x") for i, t in enumerate(texts)], DOC))

    def shingles(text):
        w = [x.lower() if x.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert rows_of(got, "doc_id", "n_shingles", "component_id") == sorted(
        [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))], key=str)


def test_shingles_with_nearly_equal_hashes_count_each(frame):
    got = jaccard.similar_documents(frame([(1, "1034548 1558088", "en", "")], DOC), width=1)
    assert rows_of(got, "doc_id", "n_shingles") == [(1, 2)]


def test_large_sets_are_compared_by_whole_hashes():
    upper = np.arange(1, jaccard.LARGE + 1, dtype=np.uint64) << np.uint64(24)
    a, b, part = upper + np.uint64(1), upper + np.uint64(2), upper[:jaccard.LARGE - 1] + np.uint64(3)
    sets = [jaccard.unpack(jaccard.pack(x)) for x in (a, b, a, part)]
    assert np.argwhere(np.triu(jaccard.similar(sets, 75), 1)).tolist() == [[0, 2], [0, 3], [1, 3], [2, 3]]


def test_later_line_windows_go(frame):
    shared = "one line\ntwo line\nthree line\nfour line"
    docs = [(1, f"start a\n{shared}\nend a", "en", ""), (2, f"start b\n{shared}\nend b\none line", "en", ""), (3, shared, "en", ""),
            (4, "one line\ntwo line", "en", ""), (5, None, None, None), (None, shared, "en", ""), (6, "", "en", "")]
    got = lines.without_repeated_lines(frame(docs, DOC))
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()} == {
        1: (docs[0][1], 0), 2: ("start b\nend b\none line", 4), 3: ("", 4), 4: (docs[3][1], 0), 5: (None, 0), None: (shared, 0), 6: ("", 0)}


def test_later_copies_of_long_passages_go_whatever_their_lines(frame):
    long, half, rest = (" ".join(prose(seed, n)) for seed, n in ((1, 51), (2, 30), (3, 21)))
    short = " ".join(prose(4, 50))
    docs = [(1, f"start a\n{long}\nend a"), (2, long), (3, f"start b\n {long} \nend b\n{long}"), (4, f"{half}\n\n{rest}"),
            (5, f"start c\n{half}\n{rest}"), (6, f"{half}\nother"), (7, short), (8, short)]
    got = lines.without_repeated_lines(frame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got.collect()} == {
        1: (docs[0][1], 0), 2: ("", 1), 3: ("start b\nend b", 2), 4: (docs[3][1], 0), 5: ("start c", 2), 6: (docs[5][1], 0),
        7: (short, 0), 8: (short, 0)}


@needs_tokenizers
def test_token_ids_come_back_by_key(spark, frame, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ODD + [" ".join(prose(i)) + " Don't, we'll... ***" for i in range(20)]
    shards = token_ids.write_shards(frame([(i, t, "en", "") for i, t in enumerate(texts)], DOC), f"file://{tmp_path}/ids", path, end_id=2)
    want, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_ids.read_shards(shards).collect())) == want
    one = token_ids.Shard(shards.first().path, 2)
    assert one.documents(np.array([10 ** 12, -5]))[0].tolist() == [-1, -1]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(token_ids.PerfectHash.build(keys).slots(keys).tolist()) == list(range(5000))
    assert token_ids.PerfectHash.build(keys[:0]).slots(keys).tolist() == [-1] * 5000


@needs_tokenizers
def test_pieces_are_the_best_path_and_decode_to_the_text():
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary, model = unigram.Vocabulary.load(path), ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the library then searches the best path too
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = float(score)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ODD + [" ".join(prose(i)) for i in range(20)] + ["The quick brown fox jumps over the lazy dog."]
    got = unigram.encode(vocabulary, pa.array(texts))
    for ids, text in zip(got.to_pylist(), texts):
        want = library.encode(text or "")
        assert len(ids) == len(want) or abs(vocabulary.scores[ids].sum() - vocabulary.scores[want].sum()) < 1e-2
    assert unigram.decode(vocabulary, got).to_pylist() == [t or "" for t in texts]


def test_secrets_equal_a_full_scan(frame):
    # Made-up credentials for this test.
    texts = ODD + ['é password = "abcdef12" token:abc', "AKIA" + "A1" * 9 + " " + "0af" * 9, "API_KEY='zzzzzz' xoxb-1234567890ab", "no secret here"]
    got = secrets.find_secrets(frame([(i, t, "en", "") for i, t in enumerate(texts)], DOC), secrets.BASE_RULES + secrets.KEY_RULES)
    for row in got.collect():
        want = [(m.start(), n, m.end()) for n, r in enumerate(secrets.BASE_RULES + secrets.KEY_RULES)
                for m in re.finditer(r.pattern, texts[row.doc_id] or "") if len(m[r.group]) >= r.least]
        assert [(x.start, x.end) for x in row.found] == [(s, e) for s, _, e in sorted(want)]


def test_url_rules_and_reputations(frame):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://example.org/en/12#a", "http://x.org", "http://b.com/de/1", "http://b.com/en/?q", "http://notorg/"]
    got = {r.page_id: r for r in hosts.judge_urls(frame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"),
        ("x.org", "", None), ("b.com", "/de/1", "com/de/"), ("b.com", "/en/", None), ("notorg", "/", None)]
    assert hosts.judge_urls(frame([], "page_id long, url string")).count() == 0


def test_hosts_of_unwanted_pages_are_blocked_as_a_whole(frame):
    urls = [f"http://good{i % 5}.example.net/en/{i}" for i in range(60)] + [f"http://m.casino-x.example.net:8080/{i}" for i in range(12)]
    urls += ["http://good1.example.net/poker", "http://alphabets.example.net/a", "http://10.0.0.7/a", "http://shop.co.uk/a", "http://[::1]:80/"]
    got = {r.page_id: r.verdict for r in hosts.judge_urls(frame(list(enumerate(urls)), "page_id long, url string"), rules=()).collect()}
    assert {urls[i].split("/")[2] for i, v in got.items() if v == "block"} == {"m.casino-x.example.net:8080"}
    assert len(got) == len(urls) and sum(v == "block" for v in got.values()) == 12


def test_given_outcomes_decide_a_reputation(frame):
    rows = [(i, f"http://{'ab'[i % 2]}.example.com/{i}", None if i > 60 else i % 2 == 0) for i in range(80)]
    got = hosts.judge_urls(frame(rows, "page_id long, url string, fine boolean"), rules=(), good=F.col("fine")).collect()
    assert all((r.verdict == "allow") == (r.page_id % 2 == 0) for r in got)


def test_domains_and_suffixes(frame):
    names = {"a.b.example.com": ("example.com", "com"), "x.shop.co.uk:81": ("shop.co.uk", "co.uk"), "u@10.0.0.7:8": ("10.0.0.7", ""),
             "localhost": ("localhost", "localhost"), "": ("", ""), "[::1]:80": ("[::1]", "")}
    got = frame([(n,) for n in names], "host string").select("host", *hosts.domain_and_suffix(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == names


def test_quality_and_toxicity_on_held_out_rows(frame):
    # Invented junk and insults for this test.
    docs, labels = [], []
    for i in range(240):
        bad, words = i % 3 == 0, prose(i, 60)
        toxic = i % 4 == 0
        text = " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."
        docs.append((i, text + (" grobble snark" if toxic else ""), "en", ""))
        labels.append((i, int(not bad), int(toxic)))
    docs += [(1000 + i, t, None, None) for i, t in enumerate(ODD)]
    frame_docs, known = frame(docs, DOC), frame(labels[:160], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.keep for r in quality.with_quality(frame_docs, known).collect()}
    toxic = {r.doc_id: r.toxic for r in toxicity.with_severity(frame_docs, known).collect()}
    assert len(kept) == len(toxic) == len(docs) and not kept[1000] and not kept[1001]
    assert np.mean([kept[i] == (q == 1) for i, q, _ in labels[160:]]) > 0.95
    assert np.mean([toxic[i] == (t == 1) for i, _, t in labels[160:]]) > 0.95
    assert all(r.keep for r in quality.with_quality(frame(docs[:9], DOC), known.limit(0)).collect())


def test_rare_classes_are_learned_from_all_labels(frame):
    # Invented junk and insults for this test.
    docs, labels = [], [(i, 1, 0) for i in range(5000, 6000)]
    for i in range(1200):
        text = " ".join(w.upper() + "!!" for w in prose(i, 60)) if i % 40 == 1 else " ".join(prose(i, 60)) + "."
        docs.append((i, text + (" grobble snark" if i % 40 == 0 else ""), "en", ""))
        labels.append((i, int(i % 40 != 1), int(i % 40 == 0)))
    frame_docs, known = frame(docs, DOC), frame(labels, "doc_id long, quality int, toxic int")
    toxic, good = toxicity.train(frame_docs, known, most=120), quality.train(frame_docs, known, most=120)
    texts = pa.array([text for _, text, _, _ in docs])
    severe = toxic.above(toxicity.Sparse.of(texts))[:, 0] >= 0.3
    kept = good.score(quality.content_features(texts), quality.metadata_features(pa.array(["en"] * len(docs)), *[pa.nulls(len(docs), t) for t in (pa.string(), pa.int64())])) >= 0.5
    assert np.mean(severe == (np.arange(1200) % 40 == 0)) > 0.99
    assert np.mean(kept == (np.arange(1200) % 40 != 1)) > 0.99


def test_reworded_benchmark_items_are_found(frame):
    item = "Anna has 3 apples and buys 5 kg of pears from Bert before she gives 3 apples away again"
    docs = [f"text before. {item}. Text after", item.replace("3", "7").replace("5", "12").replace("Bert", "Carl"), "Anna has many apples and no pears at all today",
            None, "", item.replace("gives 3", "gives 9").replace("5 kg", "9 km")]
    got = templates.leaked_items(frame([(i, t, "en", "") for i, t in enumerate(docs)], DOC), frame([(1, item), (2, None), (3, "short")], "item_id long, text string"))
    found = {r.doc_id: r.reworded for r in got.collect()}
    assert found == {0: False, 1: True}


def test_repeated_values_must_stay_repeated(frame):
    item = "there are 3 apples in the first box and 3 apples in the second box but 5 pears outside"
    docs = [item, item.replace("3", "7").replace("5", "8"), item.replace("3", "4", 1), item.replace("5", "3")]
    got = templates.leaked_items(frame(list(enumerate(docs)), "doc_id long, text string"), frame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == {0, 1}


def test_short_benchmark_items_are_found_as_they_stand(frame):
    docs = ["so: what is 3 plus 4? nobody knows", "what is 3 plus 5", "what is 3", "What is 3 plus 4", None, ""]
    items = [(1, "What is 3 plus 4?"), (2, None), (3, ""), (4, "knows")]
    got = templates.leaked_items(frame(list(enumerate(docs)), "doc_id long, text string"), frame(items, "item_id long, text string"))
    assert rows_of(got, "doc_id", "item_id", "reworded") == [(0, 1, False), (0, 4, False), (3, 1, False)]


def test_similar_vectors_equal_brute_force(frame):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 16))
    values = [(centers[i % 30] + rng.normal(size=16) * 0.15).tolist() for i in range(240)]
    values += [values[0], values[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    got = {r.vec_id: r for r in vectors.similar_vectors(frame(list(enumerate(values)), "vec_id long, embedding array<float>")).collect()}
    v = np.array(values[:242], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    true = (v @ v.T >= 0.9).sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(242)) >= 0.95 * true.sum()
    assert all(got[i].n_links <= true[i] for i in range(242))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(242, 246))


def test_links_stay_in_a_shard_of_large_groups_of_near_copies():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(100, 32))
    v = np.repeat(centers, 60, axis=0) + rng.normal(size=(6000, 32)) * 0.05
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    graph = vectors.Graph.build(v.astype(np.float32), np.arange(6000))
    found = sum(len(q) for q, _ in vectors._links(graph, v, v[::10], 0.9, 0.98))
    assert found >= 0.98 * (v[::10] @ v.T >= 0.9).sum()


def test_vectors_of_another_length_link_with_nothing(frame):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0]), (4, []), (None, [1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(frame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[1] == (1, 1) and got[2] == (1, 1) and got[3] == (0, 3) and got[4] == (0, 4)
    assert vectors.similar_vectors(frame([], "vec_id long, embedding array<double>")).count() == 0
