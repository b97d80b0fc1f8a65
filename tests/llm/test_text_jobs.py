"""Text-preparation jobs against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import os
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    bpe,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    near_dedup,
    ngram_lm,
    sharding,
    vector_dedup,
    warc,
)
from tessera.llm.elias_fano import EliasFano

ENGLISH = "the cat sat on the mat and looked at the big red house near the river while it was raining"
FRENCH = "le chat est assis sur le tapis et regarde la grande maison rouge pendant que la pluie tombe"
# Made-up documents: copies, near copies, an empty and a null text, a repeated row, extra columns.
ROWS = [
    (1, ENGLISH, "en", "a"),
    (2, ENGLISH.upper(), "en", "a"),
    (3, ENGLISH + " today", "en", "b"),
    (4, FRENCH, "fr", "b"),
    (4, FRENCH, "fr", "b"),
    (5, "", None, None),
    (6, None, "en", "c"),
    (7, "?! 12", "en", "c"),
    (8, "word", None, "c"),
    (9, "long " * 30_000, "en", "a"),
    (None, "a row without an id", "en", None),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def documents(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    return frame.withColumns({name: F.lit("x") for name in ("copies", "digest", "node", "kept")})


@pytest.fixture(scope="module")
def none(documents):
    return documents.limit(0)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_exact_copies(documents, none):
    digests = documents.select("doc_id", exact_dedup.text_digest("text").alias("digest"))
    rows = exact_dedup.mark_copies(digests).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert len(rows) == len(ROWS)
    assert found[1] == (2, 2, False) and found[2] == (2, 2, True)
    assert found[5] == (6, 2, False) and found[4] == (4, 2, True)
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([2, 3, 4, 6, 7, 8, 9, None])
    assert exact_dedup.drop_copies(none).count() == 0


def test_cuckoo_index_inserts_finds_deletes_and_grows():
    index = exact_dedup.DigestIndex(buckets=2)
    digests = [hashlib.sha256(bytes([n % 256, n // 256])).digest() for n in range(3000)]
    for n, digest in enumerate(digests):
        index.insert((digest, n))
    assert all(index.find(d) == (d, n) for n, d in enumerate(digests))
    for n in range(0, 3000, 2):
        index.delete((digests[n], n))
    assert [index.find(d) is not None for d in digests] == [n % 2 == 1 for n in range(3000)]


def test_near_duplicates_match_brute_force(spark, none):
    rng = np.random.default_rng(3)
    base = [f"w{n}" for n in range(60)]
    texts = []
    for _ in range(60):
        text = list(base)
        for at in rng.integers(0, 60, rng.integers(0, 7)):
            text[at] = f"x{rng.integers(0, 40)}"
        texts.append(" ".join(text))
    rows = [(n, t) for n, t in enumerate([*texts, "", None, "one", "ONE"])]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    sets = [
        {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
        for w in (words(t) for _, t in rows)
    ]
    component = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 100 * len(one & two) >= 80 * len(one | two):
                    component[a] = min(component[a], component[b])
    for r in found.collect():
        assert (r.component_id, r.n_shingles) == (component[r.doc_id], len(sets[r.doc_id]))
    assert near_dedup.drop_near_duplicates(none).count() == 0


def test_mixture_meets_targets_and_reruns_agree(documents, none):
    rows = documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content_key")
    )
    found = mixing.mix_sources(rows).collect()
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in found))
    again = mixing.mix_sources(rows.repartition(3)).collect()
    assert Counter((r.doc_id, r.taken) for r in found) == Counter((r.doc_id, r.taken) for r in again)
    assert mixing.mixture(documents).columns == documents.columns
    assert mixing.mixture(none).count() == 0


def test_shards_are_gapless(documents, none):
    rows = documents.select(
        "doc_id", F.lit(8).cast("long").alias("bytes"), F.lit(1).cast("long").alias("tokens"), F.xxhash64("text").alias("group")
    )
    found = sharding.shard_rows(rows, shards=3).collect()
    slots = {n: sorted(r.slot for r in found if r.shard == n) for n in range(3)}
    assert all(s == list(range(len(s))) for s in slots.values()) and len(found) == len(ROWS)
    assert sharding.shard_rows(rows.limit(0), shards=3).count() == 0


def test_equal_texts_share_a_shard(spark):
    # Made-up sizes: 60 groups of up to five copies, and one that fills more than a shard.
    groups = [n // 5 + 1 for n in range(300)] + [99] * 200
    rows = spark.createDataFrame([(n, 10, 2, g) for n, g in enumerate(groups)], "doc_id long, bytes long, tokens long, group long")
    found = sharding.shard_rows(rows, shards=4).collect()
    homes = {g: {r.shard for r in found if r.group == g} for g in set(groups)}
    assert all(len(shards) == 1 for g, shards in homes.items() if g != 99) and len(homes[99]) > 1
    assert max(Counter(r.shard for r in found).values()) <= 140


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>" + "text " * 50
    rows = [(3, "http://a/3", page), (1, None, page), (2, "http://a/2", "short"), (4, "u", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, f"file:{tmp_path}/warc")).collect()
    kinds = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in found}
    assert kinds["<urn:page:3>"] == ("revisit", "<urn:page:1>", len(page))
    assert {k for k, v in kinds.items() if v[0] == "response"} == {f"<urn:page:{n}>" for n in (1, 2, 4, 5)}
    assert all(r.gap is None for r in found)


def test_ordinary_archives_are_read_and_gaps_named(spark, tmp_path):
    body = b"<p>page</p>"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    kinds = [f"sha1:{sha1}", f"SHA-256:{hashlib.sha256(body).hexdigest()}", "", "sha1:WRONG"]
    data = b""
    for digest in kinds:
        headers = {"WARC-Type": "response", "Content-Type": "application/http; msgtype=response"}
        headers |= {"WARC-Payload-Digest": digest} if digest else {}
        data += warc.record_bytes(headers, b"HTTP/1.1 200 OK\r\n\r\n" + body)
    (tmp_path / "a.warc.gz").write_bytes(data)
    paths = spark.createDataFrame([(f"file:{tmp_path}/a.warc.gz",)], "path string")
    found = warc.read_archives(paths).orderBy("start").collect()
    assert [r.payload_digest for r in found] == [hashlib.sha256(body).hexdigest()] * 3 + [None]
    assert [r.gap for r in found] == [None] * 3 + ["payload digest differs"]
    assert found[3].end == len(data)


def test_damaged_archives_are_salvaged():
    records = [warc.record_bytes({"WARC-Type": "resource"}, f"block {n}".encode() * 40) for n in range(5)]
    broken = bytearray(b"".join(records))
    at = len(records[0])
    broken[at + 30 : at + 40] = b"\0" * 10  # deliberately corrupted for the test
    items = list(warc.salvage(io.BytesIO(bytes(broken))))
    assert [type(i) for i in items] == [warc.Record, warc.Gap, warc.Record, warc.Record, warc.Record]
    assert (items[1].start, items[1].end) == (at, at + len(records[1]))
    plain = b"".join(gzip.decompress(r) for r in records)
    assert len(list(warc.salvage(io.BytesIO(plain)))) == 5
    cut = list(warc.salvage(io.BytesIO(b"junk" + plain[:-9])))
    assert [type(i) for i in cut] == [warc.Gap, *[warc.Record] * 4, warc.Gap]


def test_main_text_and_site_template(spark):
    page = (
        '<html><head><title>t</title></head><body><nav>menu</nav><div class=x>Join our club</div>'
        "<main><h1>Title {n} &amp; more</h1><p>One<br>two {n}<p>three</main><footer>end</footer>"
    )
    rows = [(n, f"http://site.example/{n}", page.replace("{n}", str(n))) for n in range(30)]
    rows += [(30, None, None), (31, "http://other.example/", "<div>Join our club</div><p>body"), (32, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found[7] == "Title 7 & more\n\nOne two 7\n\nthree"
    assert found[30] == found[32] == "" and found[31] == "Join our club\n\nbody"
    loose = [(n, f"http://b.example/{n}", f"<div>Join our club</div><p>body {n}") for n in range(30)]
    pages = spark.createDataFrame(loose, "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_main_text(pages).collect()} == {f"body {n}" for n in range(30)}


def test_templates_are_counted_by_page(spark):
    # Made-up pages: a script longer than any text, and a notice on few of a host's pages.
    page = "<script>{s}</script>{notice}<p>body {n}"
    notice = "<div>Join our club</div>"
    rows = [
        (n, f"http://a.example/{n}", page.format(s="x" * 500, notice=notice if n < 12 else "", n=n))
        for n in range(1500)
    ]
    rows += [(n, f"http://b.example/{n}", notice + "<p>one page") for n in range(1500, 1530)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert all(found[n] == f"body {n}" for n in range(1500))
    assert all(found[n] == "Join our club\n\none page" for n in range(1500, 1530))


@pytest.mark.parametrize(
    "html",
    [
        "<main class='has-sidebar'><p>text</main>",
        "<article class='post comments-open comment'><p>text</article>",
        "<div id='search-results'><p>text</div>",
        "<div class='search'><article><p>text</article></div>",
        "<p>text</p><div class='wide search'>find</div>",
    ],
)
def test_names_never_drop_the_article(html):
    assert html_text.Page(html).blocks(set()) == ["text"]


@pytest.mark.parametrize(
    "html",
    [
        "<article><p>text</p></article><article class='comment'><p>nice read</article>",
        "<main><p>text<section class=comments><article class=comment>me too</article></section></main>",
        "<div class=related><article>another story</article></div><article>text</article>",
        "<article>text</article><ul class='comment-list'><li>first</ul>",
        "<article>te<wbr>xt</article>",
    ],
)
def test_comments_and_teasers_are_no_main_text(html):
    assert html_text.Page(html).blocks(set()) == ["text"]


def test_template_after_many_blank_pieces(spark):
    # A made-up notice that stands behind line breaks on every page.
    notice = f"<div>{'<br>' * 60}Join our club</div>"
    rows = [(n, f"http://a.example/{n}", f"{notice}<p>body {n}") for n in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_main_text(pages).collect()} == {f"body {n}" for n in range(30)}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_unclosed_tags_do_not_slow_a_page_down():
    steps = []
    for n in (2_000, 16_000):
        begin = time.process_time()
        assert len(html_text.Page("<b>" * n + "<p>text</p>" * n).blocks(set())) == n
        steps.append(time.process_time() - begin)
    assert steps[1] < 30 * steps[0]


def test_tokens_equal_the_tokenizer(documents, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = documents.sparkSession.createDataFrame(
        [("a\x1cb \x85c <|endoftext|> X<|startoftext|>y <|ENDOFTEXT|>",), ("İstanbul ΣΑΣ don't!! 😀👍🏽 中文",)], "text string"
    )
    for r in bpe.encode_documents(documents.select("text").union(odd)).collect():
        wanted = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == wanted
        assert r.decoded == tokenizer.decode(wanted, skip_special_tokens=False)
    assert bpe.encode_documents(none).count() == 0


def test_language_spans_and_rejects(documents, none):
    model = language_id.train(documents.select("doc_id", "text", "lang").where("doc_id IN (1, 4)"))
    mixed = documents.sparkSession.createDataFrame([(f"{ENGLISH} {FRENCH}",)], "text string")
    rows = documents.select("text").union(mixed).withColumn("f", language_id.identify(F.col("text"), model)).collect()
    found = {r.text: r.f for r in rows}
    assert found[ENGLISH].lang == "en" and found[FRENCH].lang == "fr"
    assert found[None].lang == found[""].lang == found["?! 12"].lang == "und"
    assert [s.lang for s in found[f"{ENGLISH} {FRENCH}"].spans] == ["en", "fr"]
    empty = language_id.train(none.select("doc_id", "text", "lang"))
    assert {r.x for r in documents.select(language_id.identify(F.col("text"), empty)["lang"].alias("x")).collect()} == {"und"}


def test_best_path_is_optimal():
    rng = np.random.default_rng(5)
    counts = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)).astype(np.float32)
    path, at = language_id.best_path(scores, counts, 0.7), 0
    for count in counts:
        own = scores[at : at + count]
        value = lambda p, own=own: sum(own[i, s] for i, s in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:], strict=False))
        if count:
            best = max(value(np.unravel_index(n, (3,) * count)) for n in range(3**count))
            assert value(path[at : at + count]) == pytest.approx(best, abs=1e-5)
        at += count


def test_base_scores_are_exact(documents):
    texts = documents.select("doc_id", "text")
    model, counts = ngram_lm.train(texts)
    seen = Counter(w for _, t, *_ in ROWS for w in [*words(t), None])
    total, bottom = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    assert model.total == total
    for r in ngram_lm.score_texts(texts, model, counts).collect():
        text = next(t for i, t, *_ in ROWS if i == r.doc_id)
        wanted = sum(math.log10((seen[w] + 0.5) / bottom) for w in [*words(text), None])
        assert r.base_score == pytest.approx(wanted) and r.n_tokens == len(words(text)) + 1


def test_elias_fano_matches_binary_search():
    rng = np.random.default_rng(1)
    for size, top in ((0, 5), (1, 1), (1000, 3000), (5000, 1 << 40)):
        values = np.unique(rng.integers(0, top, size))
        queries = np.concatenate([rng.integers(0, top + 10, 2000), values])
        assert (EliasFano.build(values).successor(queries) == np.searchsorted(values, queries)).all()


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 16)) * 0.1
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, rows[0][1], None), (304, [None] * 16, 1), (305, [float("nan")] * 16, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows[:301]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:301]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(301, dtype=bool)
    assert sum(found[n].n_links for n in range(301)) >= 0.95 * linked.sum()
    assert all(found[n].n_links <= linked[n].sum() for n in range(301))
    assert all(found[n].n_links == 0 and found[n].kept for n in range(301, 306))


def test_tight_cluster_of_vectors_is_counted_in_full():
    random = np.random.default_rng(5)
    # Made-up vectors: 900 near copies of one vector among 300 others.
    vectors = random.normal(size=(1200, 16))
    vectors[300:] = vectors[0] + 0.02 * random.normal(size=(900, 16))
    ids = np.sort(random.choice(10_000, len(vectors), replace=False))
    table = pa.table({"node": ids, "vector": list(vectors), "copies": np.ones(len(ids), np.int64)})
    for name, value in {"shard": 7, "shards": [7], "block": 0, "i": 0, "j": 0}.items():
        table = table.append_column(name, pa.array([value] * len(ids)))
    tracemalloc.start()
    found = vector_dedup._link_rows(0.98)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (found.column("found").to_numpy() == (unit @ unit.T >= 0.98).sum(1) - 1).all()
    assert len(set(found.column("near").to_pylist()[300:])) == 1
    assert peak < 100 << 20


def test_large_groups_of_near_vectors_are_linked_in_full(spark, monkeypatch):
    random = np.random.default_rng(8)
    # Made-up vectors: two groups of 100 near copies, and one larger than a shard.
    centres = np.repeat(random.normal(size=(3, 16)), [100, 100, 500], axis=0)
    vectors = centres + 0.01 * random.normal(size=centres.shape)
    rows = [(n, v.tolist(), int(n >= 200)) for n, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(vector_dedup, "SHARD_VECTORS", 210)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(frame).collect()}
    wanted = [(99, 0)] * 100 + [(99, 100)] * 100 + [(499, 200)] * 500
    assert found == dict(enumerate(wanted))
    nodes = frame.where("label = 1").selectExpr("vec_id AS node", "embedding AS vector", "'x' AS space")
    assert vector_dedup.overlapping_shards(nodes).count() == 500


def test_held_out_rules(spark):
    rows = spark.range(50).select("id", language_id.held_out("id").alias("a"), ngram_lm.held_out("id").alias("b")).collect()
    assert all((r.a, r.b) == (zlib.crc32(str(r.id).encode()) % 3 == 1, zlib.crc32(str(r.id).encode()) % 5 == 1) for r in rows)
