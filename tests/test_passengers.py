from pyspark.sql import functions as F

from annolytics.plans import passengers as P

# A made-up manifest with missing, 'n/a', 'NaN' and empty values.
CSV_ROWS = [
    ("0", "3", "male", "20", "8.0", "S"),
    ("1", "1", "female", "40", "70.5", "C"),
    ("1", "2", "female", None, "13.0", "S"),
    ("0", "3", "male", "30", "7.5", "Q"),
    ("1", "1", "female", "60", "80.0", None),
    ("0", "2", "male", "n/a", "10.5", "S"),
    ("1", "3", "female", "4", "16.5", "S"),
    ("0", "3", "male", "NaN", "9.0", "S"),
]


def _raw(spark):
    rows = [(i + 1, *r) for i, r in enumerate(CSV_ROWS)]
    return spark.createDataFrame(rows, "passenger_id long, survived string, pclass string, sex string, age string, "
                                       "fare string, embarked string")


def test_typing_and_cleaning(spark):
    t = P.typed(_raw(spark))
    prof = {r.stage: r for r in P.null_profile(t, "before").collect()}
    assert prof["before"].age == 2 and prof["before"].embarked == 1
    clean = P.complete_rows(t)
    assert clean.count() == 4


def test_index_order_and_shared_unknown(spark):
    clean = P.complete_rows(P.typed(_raw(spark)))
    model = P.fit_indexer(clean)
    assert model.labelsArray[0] == ["female", "male"]
    assert model.labelsArray[1] == ["S", "C", "Q"]
    unseen = spark.createDataFrame([("other", None)], "sex string, embarked string")
    row = model.transform(unseen).first()
    assert row.sex_index == 2.0 and row.embarked_index == 3.0


def test_parse_float_rules(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("12,50",), ("nan",), ("1e3",), ("",), (None,), ("+.5",), ("x",)], "v string")
    got = [r.f for r in df.select(P.parse_float("v").alias("f")).collect()]
    assert got[0] == 12.5 and got[1] is None and got[2] != got[2] and got[3] == 1000.0
    assert got[4] is None and got[5] is None and got[6] == 0.5 and got[7] is None


def test_split_is_stable_and_complete(spark, sf001):
    split = P.passenger_split(spark, sf001)
    again = P.passenger_split(spark, sf001).repartition(7)
    assert sorted(split.collect()) == sorted(again.collect())
    assert split.count() == P.passengers_complete_rows(spark, sf001).count()
    per_id = split.groupBy("passenger_id").agg(F.countDistinct("is_train").alias("n")).where("n > 1")
    assert per_id.count() == 0


def test_forest_beats_majority(spark, sf001, tmp_out):
    row = P.run_survival_forest(spark, sf001, tmp_out).first()
    assert row.n_train + row.n_test == row.n_clean
    assert row.accuracy >= row.majority_accuracy + 0.05
    model = P.load_forest(tmp_out + "/forest")
    assert model.getNumTrees == 20 and model.getOrDefault("maxDepth") == 5


def test_validation_reasons(spark):
    df = spark.createDataFrame([(1, " 1", "x", " male", "NaN", "", "s ")],
                               "passenger_id long, survived string, pclass string, sex string, age string, "
                               "fare string, embarked string")
    got = {(r.column, r.reason) for r in P.problems(df).collect()}
    assert got == {("pclass", "unparseable"), ("sex", "padded"), ("age", "nan"), ("fare", "missing"),
                   ("embarked", "padded")}


def test_manifest_scoring_leaves_nobody_out(spark, odd_dir, tmp_out):
    import statistics

    P.run_survival_forest(spark, odd_dir, tmp_out)
    rows = {r.passenger_id: r for r in P.run_manifest_scoring(spark, tmp_out, odd_dir, tmp_out).collect()}
    given = {r.passenger_id: r for r in P.passengers_typed(spark, odd_dir).collect()}
    assert rows.keys() == given.keys()
    for i, r in rows.items():
        assert r.filled == [c for c in P.FILLED_COLUMNS if given[i][c] is None or given[i][c] != given[i][c]]
        assert r.prediction == float(r.probability_1 > 0.5)
    held_out = P.passenger_forest_predictions(spark, odd_dir).collect()
    assert held_out and all(abs(rows[r.passenger_id].probability_1 - r.probability_1) < 1e-9 for r in held_out)
    train = P.with_split(P.complete_rows(P.typed(P.raw(spark, odd_dir).distinct()))).where("is_train").collect()
    fill = P.ImputerModel.load(tmp_out + "/fill").surrogateDF.first()
    assert abs(fill.age - statistics.median(r.age for r in train)) <= 1


def test_depth_is_chosen_without_test_rows(spark, sf0001, tmp_out, monkeypatch):
    monkeypatch.setattr(P, "DEPTHS", [1, 3])
    rows = P.run_forest_tuning(spark, sf0001, tmp_out).collect()
    best = max(rows, key=lambda r: (r.cv_accuracy, -r.max_depth))
    assert [r.chosen for r in rows] == [r is best for r in rows] and all((r.test_accuracy is None) != r.chosen for r in rows)
    # Other labels for the test rows, made up here, change the reported accuracy alone.
    raw = P.raw
    monkeypatch.setattr(P, "raw", lambda *a: P.with_split(raw(*a)).withColumn(
        "survived", F.when(F.col("is_train"), F.col("survived")).otherwise("1")).drop("bucket", "is_train"))
    again = P.run_forest_tuning(spark, sf0001, tmp_out).collect()
    assert [r[:3] for r in again] == [r[:3] for r in rows]


def test_tuning_does_not_depend_on_shuffle_partitions(spark, sf0001, tmp_out, monkeypatch):
    monkeypatch.setattr(P, "DEPTHS", [3])
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("2", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(P.run_forest_tuning(spark, sf0001, tmp_out).collect())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
