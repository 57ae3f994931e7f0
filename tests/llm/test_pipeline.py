"""The pipeline's stages over small tables with odd rows; texts and insults are made up for the test."""

import random

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_acts_on_what_the_last_one_kept(spark, scratch):
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(3000)}" for _ in range(40)) for _ in range(300)]
    labels = []
    for i in range(0, 300, 3):
        toxic = i % 2
        texts[i] += " you scoundrel and villain" if toxic else " fine"
        labels.append((i, toxic))
    texts[290] = texts[288]
    texts[299] = "password=abcdefgh12 " + texts[299]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)] + [(300, None, None, None, None), (301, "", "en", "a", 0)]
    write_tables(spark, scratch, rows, labels)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in P.STAGES:
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = docs.collect()
        if name != P.STAGES[-1][0]:
            assert docs.columns == P.COLUMNS
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["toxicity"] == set(range(302)) - {i for i, toxic in labels if toxic}
    assert ids["near copies"] == ids["toxicity"] - {290}
    assert ids["secrets"] == ids["near copies"]
    assert [r.text for r in kept["secrets"] if r.doc_id == 299] == ["[assign] " + texts[299].split(" ", 1)[1]]
    assert len(kept["byte tokens"]) == len(kept["source mix"])
    assert all(r.n_tokens == len(r.token_ids) for r in kept["byte tokens"])


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_themselves(spark, scratch):
    rng = random.Random(3)
    text = lambda: " ".join(f"word{rng.randrange(3000)}" for _ in range(40))
    rows, labels = [], []
    for i in range(120):
        rows.append((i, text() + (" you scoundrel and villain" if i % 2 else " fine"), "en", "a", 1))
        labels.append((i, i % 2))
    copy, shared, lone = text(), text(), text()
    odd = [(None, text() + " you scoundrel and villain"), (None, lone), (None, copy), (500, copy), (600, shared), (600, shared), (600, text())]
    write_tables(spark, scratch, rows + [(i, t, "en", "b", 1) for i, t in odd], labels)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    clean = P.drop_toxic(spark, docs, scratch)
    assert sorted(r.text for r in clean.collect()) == sorted([t for i, t, *_ in rows if i % 2 == 0] + [t for _, t in odd[1:]])
    # Also where the rows do not come straight from files.
    found = P.drop_near_copies(spark, clean, scratch).where("source = 'b'").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(0, lone), (500, copy), (600, shared), (600, odd[6][1])])
    mixed = P.mix_sources(spark, docs, scratch).groupBy("text").count().collect()
    times = {t: sum(t == other for _, other in odd) for _, t in odd}
    assert all(r["count"] <= 3 * times.get(r.text, 1) for r in mixed)
    assert {lone, odd[0][1], odd[6][1]} <= {r.text for r in mixed}


def test_empty_tables_pass_through(spark, scratch):
    write_tables(spark, scratch, [], [])
    assert P.run(spark, scratch).count() == 0
