"""A learned column-role model for uploaded guest lists.

Each column of each file is described by the words of its normalized header
and by statistics of its values over all of the file's data rows (share of
email-like values, of 6-12 digit values, of values with a space, of letters
only, mean length). Operator overrides are the true labels; as they are few,
training adds weak ones: header-word matches, and 'none' for columns with
neither a header match nor a value pattern. A multinomial logistic regression
is trained with Spark ML on files outside a held-out share (chosen by a hash of
the file id), tested only on the overrides of held-out files, and scored on all
columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ingest import (
    DNI_PATTERN, EMAIL_PATTERN, ROLES, column_roles, data_rows, file_headers, non_blank, normalize_header,
)

LABELS = list(ROLES) + ["none"]
STATS = ["n_values", "email_share", "dni_share", "space_share", "alpha_share", "mean_length"]


def column_features(sheet_rows: DataFrame) -> DataFrame:
    """One row per (file, column): header words and value statistics."""
    has_data = sheet_rows.where(non_blank(F.col("cells"))).select("file_id").distinct()
    cols = file_headers(sheet_rows).join(has_data, "file_id", "left_semi").select(
        "file_id", F.posexplode("header").alias("pos", "column_name"))
    cols = cols.withColumn("words", F.split(normalize_header(F.col("column_name")), " "))
    values = data_rows(sheet_rows).select("file_id", F.explode("cells").alias("column_name", "v")).where(
        F.col("v").isNotNull() & (F.col("v") != ""))
    n = F.count(F.lit(1))
    stats = values.groupBy("file_id", "column_name").agg(
        n.alias("n_values"),
        (F.count_if(F.col("v").rlike(EMAIL_PATTERN)) / n).alias("email_share"),
        (F.count_if(F.col("v").rlike(DNI_PATTERN)) / n).alias("dni_share"),
        (F.count_if(F.col("v").contains(" ")) / n).alias("space_share"),
        (F.count_if(F.col("v").rlike(r"^[\p{L} .'-]+$")) / n).alias("alpha_share"),
        F.avg(F.length("v")).alias("mean_length"),
    )
    out = cols.join(stats, ["file_id", "column_name"], "left")
    for c in STATS:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out.withColumn("n_values", F.log1p("n_values"))


def column_labels(sheet_rows: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Label per (file, column): override role, else header-word role, else 'none' when
    neither a header word nor a value pattern suggests a role; other columns stay unlabelled."""
    roles = column_roles(sheet_rows, upload_files).where(F.col("role").isNotNull())
    best = roles.groupBy("file_id", "column_name").agg(F.min_by("role", "priority").alias("role"),
                                                       F.min("priority").alias("priority"))
    return best.select("file_id", "column_name",
                       F.when(F.col("priority") <= 1, F.col("role")).alias("label"),
                       F.col("priority"))


def column_role_model(sheet_rows: DataFrame, upload_files: DataFrame, holdout: float = 0.25,
                      seed: int = 7) -> DataFrame:
    """Trains the role model and scores every column.

    Columns of held-out files are tested if an operator named their role, else
    unlabelled. Output: file_id, column_name, label (null when unlabelled), predicted_role,
    confidence, split ('train', 'test' or 'unlabelled').
    """
    feats = column_features(sheet_rows)
    labels = column_labels(sheet_rows, upload_files)
    data = feats.join(labels, ["file_id", "column_name"], "left").withColumn(
        "label", F.when(F.col("priority").isNull(), F.lit("none")).otherwise(F.col("label")))
    bucket = F.abs(F.xxhash64("file_id")) % 1000
    held_out, named = bucket < int(holdout * 1000), F.coalesce(F.col("priority") == 0, F.lit(False))
    data = data.withColumn("split", F.when(F.col("label").isNull() | (held_out & ~named), F.lit("unlabelled"))
                           .when(held_out, F.lit("test")).otherwise(F.lit("train")))
    indexer = StringIndexerModel.from_labels(LABELS, inputCol="label", outputCol="y", handleInvalid="keep")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=512)
    vec = VectorAssembler(inputCols=["tf"] + STATS, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=60,
                            regParam=0.01)
    train = data.where(F.col("split") == "train")
    model = Pipeline(stages=[indexer, tf, vec, lr]).fit(train)
    scored = model.transform(data.withColumn("label", F.coalesce("label", F.lit("none"))))
    names = F.array(*[F.lit(x) for x in LABELS])
    return scored.select(
        "file_id", "column_name",
        F.when(F.col("split") != "unlabelled", F.col("label")).alias("label"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_role"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "split",
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Share of held-out labelled columns whose predicted role equals the label."""
    test = scored.where(F.col("split") == "test")
    return test.agg(F.count(F.lit(1)).alias("columns"),
                    F.avg((F.col("predicted_role") == F.col("label")).cast("double")).alias("accuracy"))
