"""Training-data operators on small tables made up for the tests, against brute force, libraries or round trips."""

import base64
import gc
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestar.llm import (byte_bpe, line_dedup, main_text, ngram_join, packing, passages, quality_rules,
                          vector_search)

ODD_TEXTS = [None, "", " \n\t", "one", "it's  we'll x\n\n 12ab!?", "漢字 é́ 😀", "a b c d e f " * 3000, "same words here", "same words here"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, texts, first=0):
    """Documents with an extra column whose name an operator could use itself."""
    rows = [(first + i, t, "en", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string")


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_the_library_and_round_trips(spark, tokenizer_dir):
    tiktoken = pytest.importorskip("tiktoken")
    file = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(4)
    texts = ODD_TEXTS + ["".join(r.choices(["a", "'", "ll", " ", "\n", "9", "!", "ß", "x" * 90], k=30)) for _ in range(300)]
    rows = byte_bpe.encode_texts(documents(spark, texts), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert list(row.ids) == encoding.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_packing_holds_every_id_once(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = ODD_TEXTS + [prose(i, 50 + 40 * i) for i in range(40)]
    rows = packing.pack_documents(documents(spark, texts), file, window=512).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for i, own in rows.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert rows.doc_id.nunique() == len(texts)
    used = rows.groupby("sequence_id").length.sum()
    assert used.max() <= 512 and (used < 512).sum() <= 1
    assert packing.pack_documents(documents(spark, []), file).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><body><nav>menu</nav><div class='ad'>buy<article><h1>T &amp; x</h1><p>a<b>b</b>\n c&nbsp;d<script>var t='</p>'</script>"
            "<div class=comments><p>first!</div></article><footer>f</footer>")
    assert main_text.main_text(page) == "T & x ab c d"
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("damage", ["<![x[y]]>", "<![if !IE]>", "<![endif]>", "<![CDATA[ y ]]>", "<!x y>", "<?x y>", "<!-- y -->", "</ y>", "<p class='ad'>y</p>", "<p id=sponsored-1>y</p>"])
def test_no_declaration_or_advert_disturbs_the_text(damage):
    """Markup damaged for the test."""
    for tag in ("article", "div"):
        page = f"<html><body><nav>menu</nav><{tag}><h1>A long enough heading</h1>{damage}<p>Some words of the first paragraph.</p>{damage}<p class=notice>And some of the second.</p></{tag}></body>"
        assert main_text.main_text(page) == "A long enough heading Some words of the first paragraph. And some of the second."


def shingles(text):
    words = [w.lower() if w.isascii() else w for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    base = prose(1, 120)
    texts = ODD_TEXTS + [prose(i, 80) for i in range(20)]
    for i in range(40):  # near copies on both sides of the limit
        words = base.split()
        for k in random.Random(i).sample(range(120), i % 8):
            words[k] = f"new{i}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = ngram_join.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_vector_search_equals_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(700, 8)).round(1)
    x[100:140] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [float("nan")] * 8), (5, x[5].tolist())]
    found = vector_search.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    scores = np.floor(256 * x).astype(int) @ np.floor(256 * x).astype(int).T
    want = {(q, k + 1, j, scores[q, j]) for q in range(0, 700, 50)
            for k, j in enumerate(sorted((j for j in range(700) if j != q), key=lambda j: (-scores[q, j], j))[:5])}
    assert {tuple(r) for r in found} == want


def test_text_counts_equal_brute_force(spark):
    texts = ODD_TEXTS + ["a b c a b c\nx $$\nx $$\n \n", "a a a a", prose(3, 500, words=6)]
    for row in quality_rules.text_counts(documents(spark, texts), ["doc_id"]).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if WORD.search(x)]
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (len(words), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    from math import comb

    row = spark.range(1).select(quality_rules.binomial_tail(F.lit(3).cast("long"), F.lit(2000).cast("long"), 0.005).alias("p")).first()
    assert row.p == pytest.approx(sum(comb(2000, i) * 0.005**i * 0.995 ** (2000 - i) for i in range(4)), rel=1e-9)


def test_rules_reject_junk_in_strata_with_few_labels(spark):
    texts = [prose(i, 60) for i in range(240)]
    texts[230:] = [" ".join(f"{w}#$%" for w in t.split()) for t in texts[230:]]  # made-up junk
    labels = spark.createDataFrame([(i, int(i < 230)) for i in range(240)], "doc_id long, quality int")
    rows = quality_rules.apply_rules(documents(spark, texts), labels).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(230, 240)) and not any(r.base_failed for r in rows)


def test_lines_that_match_earlier_ones_go(spark):
    line = prose(7, 40, words=5000)
    near = " ".join(["other", *line.split()[1:]])
    docs = documents(spark, [f"{line}\nalone here", f"first\n{near}\n\n{line}", None, "", "alone here"])
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows == {0: f"{line}\nalone here", 1: "first\n", 2: None, 3: "", 4: ""}


def test_short_lines_with_one_word_replaced_go_and_others_stay(spark):
    line = "the committee will meet again on monday at noon"
    texts = [line, line.replace("monday", "friday"), "the committee will rest on sunday", "see you soon", "see you later"]
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {0: line, 1: "", 2: texts[2], 3: texts[3], 4: texts[4]}


def test_lines_go_as_by_comparing_all_pairs(spark, monkeypatch):
    """With few words counted as rare and few matches checked at first, so that every way to a match is taken."""
    monkeypatch.setattr(line_dedup, "LEAST_RARE", 6)
    r = random.Random(3)
    lines = [prose(i, r.choice([1, 2, 3, 5, 9, 20, 45, 120]), words=r.choice([12, 300, 9000])) for i in range(120)]
    for _ in range(500):
        words = r.choice(lines[-60:]).split()
        for _ in range(r.randrange(1 + len(words) // 5 + 1)):
            words[r.randrange(len(words))] = f"w{r.randrange(9000)}"
        lines.append(" ".join(words))
    sets, gone = [set(line.split()) for line in lines], set()
    for i, own in enumerate(sets):
        if any(len(own & other) >= 0.75 * len(own | other) for other in sets[:i]):
            gone.add(i)
    rows = line_dedup.remove_repeated_lines(documents(spark, lines)).collect()
    assert {x.doc_id for x in rows if not x.text} == gone and 200 < len(gone) < 600


def test_only_lines_with_more_possible_matches_are_compared_again(spark):
    ranks = np.zeros(line_dedup.WORD_BUCKETS, np.uint8)
    texts = [*[f"a b c d e f g h own{i}" for i in range(8)], "a b c d e f g h and nine words that no other line here has"]
    lines = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "doc long, line int, text string")
    groups = line_dedup._compared(line_dedup._keyed(lines, ranks)).where("e_line is null")
    marked = {r.doc for r in groups.where("more").collect()}
    assert {r.doc for r in groups.collect()} == set(range(9)) and marked == {5, 6, 7}


def test_join_keys_of_a_line_with_rare_words_are_few():
    """A match shares one of the first rare words, so lines of 40 words need 11 keys."""
    text = " ".join(f"word{i}" for i in range(40)).encode()
    words, row = line_dedup.ordered_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.zeros(line_dedup.WORD_BUCKETS, np.uint8))
    assert len(line_dedup.line_keys(words, row, 1)["key"]) == 11


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(11, 60, words=9000)
    fuzzy = " ".join("changed" if i == 30 else w for i, w in enumerate(shared.split()))
    texts = [f"{prose(1, 90, 9000)} {shared} {prose(2, 90, 9000)}", f"start {shared} end", f"begin {fuzzy} stop", prose(5, 300, 9000), None, ""]
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.start, r.length) for r in found.collect()} == {(1, 1, 60), (2, 1, 60)}
    kept = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert kept == {0: texts[0], 1: "start  end", 2: "begin  stop", 3: texts[3], 4: None, 5: ""}


def test_passages_with_neighbouring_changed_words_are_found_whole(spark):
    shared = prose(12, 60, words=9000).split()
    changed = [(20, 2), (30, 2), (33, 3), (45, 3)]  # made-up changes: place and number of words
    texts = [f"{prose(1, 90, 9000)} {' '.join(shared)} {prose(2, 90, 9000)}"]
    texts += [" ".join([f"begin{at}", *shared[:at], *[f"new{at + i}" for i in range(n)], *shared[at + n :], f"stop{at}"]) for at, n in changed]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.start, r.length) for r in found} == {(i + 1, 1, 60) for i in range(len(changed))}


def test_a_passage_is_found_in_a_document_that_is_neither_the_first_nor_the_last_with_its_words(spark):
    shared = prose(14, 60, words=9000).split()
    scraps = [" ".join(f"{' '.join(shared[i % 53 : i % 53 + 8])} made{k}up{i}" for i in range(53 * 60)) for k in range(2)]  # made up: eight words of it at a time
    texts = [scraps[0], f"begin {' '.join(shared)} end", scraps[1], f"start {' '.join(shared)} stop"]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert [(r.start, r.length, r.sources) for r in found if r.doc_id == 3] == [(1, 60, [1])]


def test_a_far_chain_does_not_hide_a_near_seed():
    far = list(range(0, 300, 10))
    x, y = [*far, 400, 420], [*far, 292, 312]
    assert [30, 31] in passages.chains(x, y)


def test_the_filter_of_runs_passes_the_same_small_share_of_others_however_many_runs_it_holds(spark):
    for n in (1_000, 400_000):
        runs = spark.range(n).select(F.xxhash64("id").alias("run"))
        held = runs.toArrow()["run"].to_numpy().view(np.uint64)
        words, bits = passages.run_filter(runs)
        others = np.random.default_rng(3).integers(0, 1 << 64, 200_000, dtype=np.uint64)
        assert passages.may_hold(words, bits, held).all()
        assert passages.may_hold(words, bits, others).mean() < 0.01


def test_workers_drop_tokenizers_and_what_they_remember_when_they_go_on(spark, tokenizer_dir):
    docs = documents(spark, [prose(i, 50) for i in range(40)]).repartition(8)
    packing.pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count()
    byte_bpe.encode_texts(docs, os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")).agg(F.sum(F.size("ids"))).collect()

    def remembered(batches):
        gc.collect()
        kept = sum(type(x).__name__ == "PieceCache" for x in gc.get_objects())
        for batch in batches:
            yield pa.record_batch([pa.array([kept])], ["kept"])

    assert spark.range(0, 8, 1, 8).mapInArrow(remembered, "kept long").agg(F.sum("kept")).first()[0] == 0
