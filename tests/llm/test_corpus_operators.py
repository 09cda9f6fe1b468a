"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimforge.llm import chat, decontaminate, dedup, jaccard_join, mixing, quality, sharding, token_counts, toxicity

WORDS = ["".join(p) for p in zip("abcdefghijklmnopqrstuvwxyz" * 8, "aeiouy" * 40, "lmnrst" * 40, "aeo" * 80)]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def changed(text, seed, share):
    pick = random.Random(seed)
    return " ".join(w if pick.random() > share else pick.choice(WORDS) for w in text.split(" "))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near and exact copies, odd white space, NULLs, a long text and extra columns."""
    texts = [prose(i, 40 + 7 * i) for i in range(25)]
    texts += [changed(texts[i % 5], 100 + i, 0.01 * (i % 7)) for i in range(40)]
    texts += [texts[3], texts[3].upper(), texts[4].replace(" ", "\n\t"), None, "", " \n", "one", "ONE", "two words", prose(9, 20_000)]
    rows = [(i, t, "s%d" % (i % 3) if i % 11 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


def components(rows, size, percent):
    sets = {}
    for r in rows:
        words = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, size, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_near_copies(docs, size, percent).collect()}
    assert found == components(docs.collect(), size, percent)


def test_regions_join_exactly_with_pivots():
    """Clusters of sets, joined by pivots, against comparing every pair."""
    import numpy as np

    pick = np.random.default_rng(3)
    centres = [pick.choice(5000, 120, replace=False) for _ in range(12)]
    sets = [np.unique(np.where(pick.random(120) < 0.03 * (i % 4), pick.integers(0, 5000, 120), centres[i % 12])).astype(np.uint64) for i in range(200)]
    root = list(range(200))
    for _ in range(6):
        for a, b in combinations(range(200), 2):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                root[a] = root[b] = min(root[a], root[b])
    assert jaccard_join.linked_roots(sets, 80) == root


def test_exact_copies(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", r.text or "").encode()).hexdigest(), []).append((-len(r.text or ""), r.doc_id))
    found = dedup.exact_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.keep_id, r.group_size) == (min(groups[r.text_sha256])[1], len(groups[r.text_sha256]))
        assert r.kept == (r.keep_id == r.doc_id)


def test_conversations_survive_a_round_trip(spark):
    """The texts are made up to imitate the template's control strings."""
    hard = ["<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>\n<", "|", None, "", "é<|<|\\"]
    rows = [(1, i, "assistant" if i % 2 else "us<|er", t) for i, t in enumerate(hard)] + [(2, None, None, "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(messages).collect()}
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:-1])
    loss = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert found[2].n_turns == 1


def test_attachments_become_placeholders(spark):
    parts = [("text", "see", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.ogg", None, None, 2.0, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(messages).first()
    assert row.formatted == "<|im_start|>user<|im_sep|>see<|image|><|audio|><|im_end|>"
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.ogg", 50)]


def test_shards_are_gapless_and_do_not_depend_on_partitions(docs):
    placed = sharding.assign_shards(docs, 7)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(docs.repartition(11), 7).exceptAll(placed).isEmpty()


@pytest.mark.parametrize("total", [1, 2, 3, 10, 97, 1000])
def test_feistel_network_permutes(spark, total):
    places = [r.p for r in spark.range(total).select(sharding.permute(F.col("id"), total, 5).alias("p")).collect()]
    assert sorted(places) == list(range(total))


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_rates(sizes).collect()}
    assert targets == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), "c": pytest.approx(295 / 3), None: 0.0}


def test_sources_that_fill_up_together_share_by_weight(spark):
    sizes = spark.createDataFrame([("a", 500), ("b", 200), ("c", 100)], "source string, size long")
    assert {r.source: r.target for r in mixing.source_rates(sizes).collect()} == pytest.approx({"a": 750, "b": 300, "c": 150})


def test_mix_repeats_whole_documents(docs):
    taken = {r.doc_id: r.copies for r in mixing.mixed_copies(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in taken.items() if n} and max(counts.values()) <= 2


def test_benchmark_passages_are_found(spark):
    items = spark.createDataFrame([(1, prose(1, 20)), (2, prose(2, 50)), (3, None), (4, "too short")], "item_id long, text string")
    known = {r.item_id: r.text for r in items.collect()}
    rows = [(1, prose(5, 300) + " " + known[1].upper().replace(" ", ", ") + " " + prose(6, 50)), (2, prose(7, 200)), (3, None), (4, known[2])]
    rows += [(5, " ".join(known[1].split()[:9]) + " " + prose(8, 90)), (6, "")]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(1, 1, 300, 20), (4, 2, 0, 50)}


def test_edited_copies_of_items_with_common_text_are_found(spark):
    """Items 1 and 2 are equal; the others begin with the same instructions."""
    swap = lambda text, at: " ".join("changed" if i == at else w for i, w in enumerate(text.split()))
    twice, asked = prose(1, 50), prose(2, 35)
    items = [(1, twice), (2, twice)] + [(i, f"{asked} {prose(i, 20)}") for i in range(3, 18)]
    rows = [(1, swap(twice, 25)), (2, swap(items[2][1], 45)), (3, f"{asked} {prose(9, 5)}"), (4, swap(items[3][1], 15))]
    items += [(18, f"{asked} {prose(18, 3)}")]
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    similarity = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert set(similarity) == {(1, 1), (1, 2), (2, 3), (4, 4)}
    assert similarity[1, 1] == pytest.approx(41 / 51) and similarity[2, 3] == pytest.approx(46 / 56)


def test_length_histogram(spark):
    lengths = spark.createDataFrame([(1, 3), (2, 3), (3, 10), (4, 0)], "doc_id long, n_tokens long")
    rows = {r.context_limit: r for r in token_counts.length_histogram(lengths).collect()}
    assert [(rows[n].docs_within, rows[n].tokens_within, rows[n].tokens_truncated) for n in (0, 3, 10)] == [(1, 0, 0), (3, 6, 9), (4, 16, 16)]


def test_classifiers_on_held_out_labels(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    for report, label in ((quality.quality_report, "quality"), (toxicity.toxicity_report, "toxic")):
        held = report(docs, labels).filter("held_out").join(labels, "doc_id")
        right, rows = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count(F.lit(1))).first()
        assert rows > 50 and right > 0.9


def test_toxic_words_in_disguise():
    lexicon = toxicity.matcher(["idiot"], toxicity.EXCEPTIONS)
    assert toxicity.hits(lexicon, toxicity.fold("An 1d10t")) and toxicity.hits(lexicon, toxicity.fold("іdіоts!"))
    assert not toxicity.hits(toxicity.matcher(["trash"], toxicity.EXCEPTIONS), toxicity.fold("The trash can"))


def test_empty_tables(docs):
    none = docs.limit(0)
    labels = none.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    for result in (
        jaccard_join.link_near_copies(none),
        dedup.exact_copies(none),
        mixing.mix(none),
        sharding.assign_shards(none),
        quality.quality_report(none, labels),
        toxicity.toxicity_report(none, labels),
    ):
        assert result.isEmpty()
