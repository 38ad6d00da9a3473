"""What each skill by itself adds to pay."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.demand import asked_for
from hirelens.operators.matching import explode_rows
from hirelens.sources.storage import checkpoint_root

# Pay values outside this range are no yearly pay.
YEARLY_PAY = (10_000, 1_000_000)
# Stands for the base pay among the skills; no skill is empty.
BASE = ""


def skill_pay_premium(facts: DataFrame) -> DataFrame:
    """The factor by which each skill changes pay, the other skills of the same listings held equal.

    The logarithm of a listing's mean yearly pay is estimated as a base plus the effects of its
    skills, with the least sum of squared errors and squared effects. So rare skills stay near 1,
    and skills that always come together share their effect. Skills compare without case.

    The squared effects enter as one more row per skill, which says that its effect is 0; plain
    least squares over all rows then give the estimate. The model has a number per skill of the lexicon.
    """
    spark = facts.sparkSession
    checkpoint_root(spark)
    yearly = F.filter("salary_values", lambda v: v.between(*YEARLY_PAY))
    mean = F.aggregate("yearly", F.lit(0.0), lambda total, v: total + v.cast("double")) / F.size("yearly")
    priced = facts.select(asked_for(F.col("skills")).alias("skills"), yearly.alias("yearly")).where(F.size("yearly") > 0)
    priced = priced.select("skills", F.ln(mean).alias("pay")).checkpoint()
    counts = explode_rows(priced, "skills", "skill").groupBy("skill").agg(F.count("*").alias("listing_count"))
    size = counts.count()
    if not size:
        return counts.withColumn("pay_factor", F.lit(None).cast("double"))
    rows = priced.withColumn("skills", F.array_append("skills", F.lit(BASE))).unionByName(
        counts.select(F.array("skill").alias("skills"), F.lit(0.0).alias("pay"))
    )
    words = CountVectorizer(inputCol="skills", outputCol="features", vocabSize=size + 1, binary=True).fit(rows)
    # The last two settings only matter to lexicons too long for an exact solution.
    line = LinearRegression(labelCol="pay", fitIntercept=False, maxIter=1000, tol=1e-12).fit(words.transform(rows))
    effects = spark.createDataFrame(
        list(zip(words.vocabulary, map(float, line.coefficients))), "skill string, effect double"
    )
    return counts.join(effects, "skill").select("skill", "listing_count", F.exp("effect").alias("pay_factor"))
