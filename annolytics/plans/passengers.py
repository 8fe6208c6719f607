"""Passenger manifest: ingest, validate, profile, clean, encode, split, and a
random-forest survival model with its scores.

The manifest arrives as text.  Typing casts numeric text to floats with nulls
for anything unparseable; cleaning drops rows with a null or NaN model value;
the train/test split hashes the passenger id with a seed, so it does not
depend on partitioning; category indexes are fitted on training rows only.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, ImputerModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annolytics.functions.columns import DECIMAL, parse_float, trim_ws
from annolytics.session import scratch_dir, stored
from annolytics.sources.csv import read_csv, write_csv
from annolytics.sources.tables import read_table

RAW_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
               "cabin", "embarked"]
FLOAT_COLUMNS = ["survived", "pclass", "age", "fare"]
CATEGORY_COLUMNS = ["sex", "embarked"]
MODEL_COLUMNS = ["survived", "pclass", "sex", "age", "fare", "embarked"]
FEATURES = ["pclass", "age", "fare", "sex_index", "embarked_index"]
SPLIT_SEED = 42
FOREST_SEED = 42
UNKNOWN = "__unknown"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


# ---------------------------------------------------------------- typing and cleaning


def typed(df: DataFrame) -> DataFrame:
    """Model columns with numeric text cast to float; case and blanks of categories kept."""
    return df.select(
        "passenger_id",
        parse_float("survived").alias("survived"),
        parse_float("pclass").alias("pclass"),
        "sex",
        parse_float("age").alias("age"),
        parse_float("fare").alias("fare"),
        "embarked",
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null model value and no NaN float (empty strings are kept)."""
    cond = F.lit(True)
    for c in MODEL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    for c in FLOAT_COLUMNS:
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def passengers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row, typed."""
    return typed(raw(spark, data_dir))


def passengers_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows without null or NaN model values, repeats included."""
    return complete_rows(passengers_typed(spark, data_dir))


def null_profile(df: DataFrame, stage: str) -> DataFrame:
    """One row: the null count of every model column, in a single pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MODEL_COLUMNS]).select(
        F.lit(stage).alias("stage"), *MODEL_COLUMNS)


def passengers_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per model column before and after cleaning."""
    t = passengers_typed(spark, data_dir)
    return null_profile(t, "before").unionByName(null_profile(complete_rows(t), "after"))


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per column from one aggregate, one row per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return one.select(F.inline(rows))


def passengers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric model columns, NaN propagating as Spark orders it."""
    return describe(passengers_typed(spark, data_dir), FLOAT_COLUMNS)


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate, mean age and mean fare per (class, sex) over distinct clean rows."""
    clean = complete_rows(typed(raw(spark, data_dir).distinct()))
    return clean.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
        (F.count_if(F.col("survived") == 1) / F.count(F.lit(1))).alias("rate"),
        F.avg(F.col("age").cast("double")).alias("mean_age"),
        F.avg(F.col("fare").cast("double")).alias("mean_fare"),
    )


# ---------------------------------------------------------------- validation


def problem_list(df: DataFrame) -> Column:
    """Array of (column, value, reason) structs: the problems of one manifest row."""
    def numeric(c: str) -> Column:
        t = trim_ws(F.col(c))
        reason = (
            F.when(F.col(c).isNull() | (t == ""), "missing")
            .when(F.lower(t) == "nan", "nan")
            .when(~t.rlike(DECIMAL), "unparseable")
        )
        return F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), reason.alias("reason"))

    def category(c: str) -> Column:
        t = trim_ws(F.col(c))
        reason = F.when(F.col(c).isNull() | (t == ""), "missing").when(F.col(c) != t, "padded")
        return F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), reason.alias("reason"))

    checks = [numeric(c) if c in FLOAT_COLUMNS else category(c) for c in MODEL_COLUMNS]
    return F.filter(F.array(*checks), lambda s: s["reason"].isNotNull())


def problems(df: DataFrame) -> DataFrame:
    """One row per (row, column) problem: passenger_id, column, raw value, reason."""
    return df.select("passenger_id", F.inline(problem_list(df)))


def passenger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the raw manifest, repeats included."""
    return problems(raw(spark, data_dir))


def validate_manifest(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write problems to ``out_dir/quarantine`` and rows without problems to ``out_dir/accepted``."""
    src = raw(spark, data_dir)
    checked = src.withColumn("_problems", problem_list(src))
    checked.select("passenger_id", F.inline("_problems")).write.mode(mode).parquet(os.path.join(out_dir, "quarantine"))
    checked.where(F.size("_problems") == 0).drop("_problems").write.mode(mode).parquet(
        os.path.join(out_dir, "accepted"))
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


# ---------------------------------------------------------------- split, encode, assemble


def with_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``bucket`` (md5 of 'seed:id', first 8 hex digits, mod 100) and ``is_train`` (bucket < 80)."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("passenger_id").cast("string")))
    bucket = F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(100)).cast("int")
    return df.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < 80)


def passenger_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hash split of the clean rows into about 80% training and 20% test."""
    return with_split(passengers_complete_rows(spark, data_dir)).select("passenger_id", "bucket", "is_train")


def fit_indexer(train: DataFrame) -> StringIndexerModel:
    """Frequency-ranked indexes (ties alphabetical); null and unseen values share the last index."""
    return StringIndexer(
        inputCols=CATEGORY_COLUMNS,
        outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(train)


def encoded(spark: SparkSession, data_dir: str, dedupe: bool = False) -> tuple[DataFrame, StringIndexerModel]:
    """Clean rows with split flags and category indexes fitted on the training side."""
    src = raw(spark, data_dir)
    if dedupe:
        src = src.distinct()
    rows = with_split(complete_rows(typed(src)))
    model = fit_indexer(rows.where("is_train"))
    return model.transform(rows), model


def passenger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = encoded(spark, data_dir)
    return out.select("passenger_id", "is_train", "sex", "sex_index", "embarked", "embarked_index")


def category_dictionary(spark: SparkSession, model: StringIndexerModel, train: DataFrame) -> DataFrame:
    """The fitted index-to-label mapping of each column with training counts; '__unknown' is last."""
    entries = []
    for c, labels in zip(CATEGORY_COLUMNS, model.labelsArray):
        entries += [(c, i, lab) for i, lab in enumerate(labels)] + [(c, len(labels), UNKNOWN)]
    labels_df = spark.createDataFrame(entries, "column string, index int, label string")
    counts = None
    for c in CATEGORY_COLUMNS:
        part = train.groupBy(F.col(c).alias("label")).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(c).alias("column"), "label", "count")
        counts = part if counts is None else counts.unionByName(part)
    return labels_df.join(counts, ["column", "label"], "left").select(
        "column", "index", "label", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def passenger_category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    out, model = encoded(spark, data_dir)
    return category_dictionary(spark, model, out.where("is_train"))


def assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.withColumn("label", F.col("survived").cast("double")))


def passenger_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per clean row, in the order pclass, age, fare, sex index, embarked index."""
    out, _ = encoded(spark, data_dir)
    return assemble(out).select("passenger_id", "is_train", "label",
                                vector_to_array("features").alias("features"))


# ---------------------------------------------------------------- forest


def train_forest(train: DataFrame, seed: int = FOREST_SEED) -> RandomForestClassificationModel:
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", maxDepth=5, numTrees=20, seed=seed
    ).fit(train)


def _forest(spark: SparkSession, data_dir: str):
    enc, indexer = encoded(spark, data_dir, dedupe=True)
    data = assemble(enc).persist()
    model = train_forest(data.where("is_train"))
    return data, indexer, model


def score(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(
        "passenger_id", "label", "prediction", vector_to_array("probability")[1].alias("probability_1"))


def passenger_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the forest: predicted class and survival probability."""
    _, indexer, model = _forest(spark, data_dir)
    rows = with_split(passengers_complete_rows(spark, data_dir)).where(~F.col("is_train"))
    return score(model, assemble(indexer.transform(rows)))


def accuracy_table(pred: DataFrame) -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def passenger_forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy_table(passenger_forest_predictions(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's importance of each feature, in feature order."""
    _, _, model = _forest(spark, data_dir)
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(f, i, float(v)) for i, (f, v) in enumerate(zip(FEATURES, imp))], "feature string, position int, importance double")


def run_survival_forest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The whole manifest job, writing its by-products under ``out_dir``.

    Writes the row count, column statistics and null profiles (``profile/``),
    the category dictionaries (``dictionaries/``), the fitted indexer, fill
    values and forest (``indexer/``, ``fill/``, ``forest/``), and returns the
    one-row summary.
    """
    src = raw(spark, data_dir)
    t = typed(src)
    describe(t, FLOAT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "profile", "describe"))
    null_profile(t, "before").unionByName(null_profile(complete_rows(t), "after")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "profile", "nulls"))

    data, indexer, model = _forest(spark, data_dir)
    train = data.where("is_train")
    category_dictionary(spark, indexer, train).write.mode("overwrite").parquet(os.path.join(out_dir, "dictionaries"))
    indexer.write().overwrite().save(os.path.join(out_dir, "indexer"))
    fit_fill_values(train).write().overwrite().save(os.path.join(out_dir, "fill"))
    model.write().overwrite().save(os.path.join(out_dir, "forest"))

    majority = train.groupBy("label").agg(F.count(F.lit(1)).alias("c")).orderBy(
        F.col("c").desc(), F.col("label")).first()
    majority_label = float(majority["label"]) if majority else 0.0
    n_read = src.count()
    test_only = ~F.col("is_train")
    summary = model.transform(data).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if("is_train").alias("n_train"),
        F.count_if(test_only).alias("n_test"),
        F.avg(F.when(test_only, (F.col("label") == majority_label).cast("double"))).alias("majority_accuracy"),
        F.avg(F.when(test_only, (F.col("label") == F.col("prediction")).cast("double"))).alias("accuracy"),
    ).select(F.lit(n_read).cast("long").alias("n_read"), "n_clean", "n_train", "n_test", "majority_accuracy",
             "accuracy")
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    data.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "summary"))


def passenger_survival_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_survival_forest(spark, data_dir, scratch_dir(spark, "passenger_survival_forest"))


# ---------------------------------------------------------------- scoring incomplete rows

FILLED_COLUMNS = ["pclass", "age", "fare"]


def fit_fill_values(train: DataFrame) -> ImputerModel:
    """The median of each numeric feature over the training rows, for rows that lack it."""
    return Imputer(inputCols=FILLED_COLUMNS, outputCols=FILLED_COLUMNS, strategy="median").fit(train)


def score_manifest(rows: DataFrame, indexer: StringIndexerModel, fill: ImputerModel,
                   forest: RandomForestClassificationModel) -> DataFrame:
    """Survival of every typed row, with the numeric features that were missing and had to be ``filled``.

    The label is not needed, and unknown categories take the shared last index.
    """
    missing = F.array(*[F.when(F.col(c).isNull() | F.isnan(c), F.lit(c)) for c in FILLED_COLUMNS])
    ready = fill.transform(rows.drop("survived").withColumn("filled", F.array_compact(missing)))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(indexer.transform(ready))
    scored = forest.transform(features).withColumn("probability_1", vector_to_array("probability")[1])
    return scored.select("passenger_id", "filled", (F.col("probability_1") > 0.5).cast("double").alias("prediction"),
                         "probability_1")


def run_manifest_scoring(spark: SparkSession, model_dir: str, data_dir: str, out_dir: str) -> DataFrame:
    """Score each passenger of ``data_dir`` once with the models that ``run_survival_forest`` left in ``model_dir``."""
    models = [cls.load(os.path.join(model_dir, name)) for cls, name in (
        (StringIndexerModel, "indexer"), (ImputerModel, "fill"), (RandomForestClassificationModel, "forest"))]
    rows = typed(raw(spark, data_dir).dropDuplicates(["passenger_id"]))
    path = os.path.join(out_dir, "scores")
    score_manifest(rows, *models).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def passenger_manifest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted survival of all passengers, whatever their rows lack."""
    out = scratch_dir(spark, "manifest_scoring")
    run_survival_forest(spark, data_dir, out)
    return run_manifest_scoring(spark, out, data_dir, out)


# ---------------------------------------------------------------- choosing the depth

DEPTHS = [2, 5, 8, 12]
FOLDS = 4
#: Training rows worth a task of their own.
ROWS_PER_TASK = 50_000


def run_forest_tuning(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Choose the forest's depth by cross-validation over hashed folds of the training rows.

    Category indexes are fitted anew for every fold.  The chosen pipeline, fitted
    on all training rows, is saved under ``out_dir/tuned``; only then do the test
    rows come in.  Folds without rows are left out; with fewer than two folds
    there is no choice, and no scores.
    """
    rows = with_split(complete_rows(typed(raw(spark, data_dir).distinct()))).withColumn("label", F.col("survived").cast("double"))
    # A forest takes a job for every level of its trees, so its few rows must not lie in many partitions.
    marked = stored(rows.withColumn("fold", F.col("bucket") % FOLDS), "tuning_rows")
    parts = min(max(1, marked.count() // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    rows = marked.drop("fold")
    train = marked.where("is_train").repartition(parts, "passenger_id").sortWithinPartitions("passenger_id").persist()
    used = sorted(r.fold for r in train.select("fold").distinct().collect())
    if len(used) < 2:
        return spark.createDataFrame([(d, None, False, None) for d in DEPTHS], TUNING)
    # The validator wants folds numbered from 0 without gaps.
    numbered = train.replace(used, list(range(len(used))), "fold")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=20, seed=FOREST_SEED)
    index = StringIndexer(inputCols=CATEGORY_COLUMNS, outputCols=[f"{c}_index" for c in CATEGORY_COLUMNS],
                          stringOrderType="frequencyDesc", handleInvalid="keep")
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    tuned = CrossValidator(
        estimator=Pipeline(stages=[index, VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]),
        estimatorParamMaps=ParamGridBuilder().addGrid(forest.maxDepth, DEPTHS).build(),
        evaluator=accuracy, numFolds=len(used), foldCol="fold", parallelism=len(DEPTHS)).fit(numbered)
    tuned.bestModel.write().overwrite().save(os.path.join(out_dir, "tuned"))
    train.unpersist()

    best = max(range(len(DEPTHS)), key=lambda i: (tuned.avgMetrics[i], -i))
    test = accuracy_table(tuned.bestModel.transform(rows.where(~F.col("is_train")))).first()["accuracy"]
    return spark.createDataFrame(
        [(d, float(tuned.avgMetrics[i]), i == best, test if i == best else None) for i, d in enumerate(DEPTHS)], TUNING)


TUNING = "max_depth int, cv_accuracy double, chosen boolean, test_accuracy double"


def passenger_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of each depth, and the held-out accuracy of the chosen one."""
    return run_forest_tuning(spark, data_dir, scratch_dir(spark, "forest_tuning"))


# ---------------------------------------------------------------- CSV ingest


def passengers_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the manifest as headed CSV, then read it back with every column a string."""
    path = out_dir or scratch_dir(spark, "passengers_csv")
    write_csv(raw(spark, data_dir).select(*RAW_COLUMNS), path, header=True, mode="overwrite")
    return read_csv(spark, path, header=True)


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_TYPED_SQL = """
typed AS (
  SELECT passenger_id,
    {survived} AS survived, {pclass} AS pclass, sex, {age} AS age, {fare} AS fare, embarked
  FROM {source}
)"""


def _float_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')"
    return (f"CASE WHEN lower({t}) = 'nan' THEN CAST('NaN' AS FLOAT) "
            f"WHEN regexp_full_match({t}, '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS FLOAT) END")


TYPED_SQL = _TYPED_SQL.format(source="passengers", **{c: _float_sql(c) for c in FLOAT_COLUMNS})
_CLEAN_SQL = """,
clean AS (
  SELECT * FROM typed WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND fare IS NOT NULL AND embarked IS NOT NULL AND NOT isnan(survived) AND NOT isnan(pclass)
    AND NOT isnan(age) AND NOT isnan(fare)
)"""

PASSENGER_SURVIVAL_RATES_SQL = "WITH distinct_rows AS (SELECT DISTINCT * FROM passengers)," + _TYPED_SQL.format(
    source="distinct_rows", **{c: _float_sql(c) for c in FLOAT_COLUMNS}) + _CLEAN_SQL + """
SELECT pclass, sex, count(*) AS n, count_if(survived = 1) AS n_survived, count_if(survived = 1) / count(*) AS rate,
       avg(CAST(age AS DOUBLE)) AS mean_age, avg(CAST(fare AS DOUBLE)) AS mean_fare
FROM clean GROUP BY pclass, sex
"""

PASSENGERS_NULL_PROFILE_SQL = "WITH" + TYPED_SQL + """,
clean AS (
  SELECT * FROM typed WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND fare IS NOT NULL AND embarked IS NOT NULL AND NOT isnan(survived) AND NOT isnan(pclass)
    AND NOT isnan(age) AND NOT isnan(fare)
)
SELECT 'before' AS stage, count_if(survived IS NULL) AS survived, count_if(pclass IS NULL) AS pclass,
  count_if(sex IS NULL) AS sex, count_if(age IS NULL) AS age, count_if(fare IS NULL) AS fare,
  count_if(embarked IS NULL) AS embarked FROM typed
UNION ALL
SELECT 'after', count_if(survived IS NULL), count_if(pclass IS NULL), count_if(sex IS NULL), count_if(age IS NULL),
  count_if(fare IS NULL), count_if(embarked IS NULL) FROM clean
"""

PASSENGER_SPLIT_SQL = "WITH" + TYPED_SQL + """,
clean AS (
  SELECT * FROM typed WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
    AND fare IS NOT NULL AND embarked IS NOT NULL AND NOT isnan(survived) AND NOT isnan(pclass)
    AND NOT isnan(age) AND NOT isnan(fare)
)
SELECT passenger_id, CAST(bucket AS INTEGER) AS bucket, bucket < 80 AS is_train FROM (
  SELECT passenger_id,
    CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket
  FROM clean
)
"""

PASSENGERS_TYPED_SQL = "WITH" + TYPED_SQL + "\nSELECT * FROM typed\n"

PASSENGERS_COMPLETE_ROWS_SQL = "WITH" + TYPED_SQL + _CLEAN_SQL + "\nSELECT * FROM clean\n"
