from cohortlake.operators import reports

# Made-up risks chosen to hit each flag, a rounding edge and a tie.
RISKS = [("a", 0.9, 0.7), ("b", 0.5, 0.4999), ("c", 0.1, 0.5), ("d", 0.2, 0.4), ("e", None, 0.2)]


def test_top_risk_flags_on_unrounded_risks(spark):
    df = spark.createDataFrame(RISKS, "person_id string, obesity_risk double, diabetes_risk double")
    got = [tuple(r) for r in reports.top_risk(df, k=4).collect()]
    assert got == [
        ("a", 0.9, 0.7, 0.8, "BOTH - high priority"),
        ("b", 0.5, 0.5, 0.5, "Obesity risk"),
        ("c", 0.1, 0.5, 0.3, "Diabetes risk"),
        ("d", 0.2, 0.4, 0.3, "Lower risk"),
    ]


def test_risk_distribution_groups(spark):
    df = spark.createDataFrame(RISKS, "person_id string, obesity_risk double, diabetes_risk double")
    got = [tuple(r) for r in reports.risk_distribution(df).collect()]
    assert got == [
        ("1. Both high", 1, 0.9, 0.7),
        ("2. Obesity high", 1, 0.5, 0.5),
        ("3. Diabetes high", 1, 0.1, 0.5),
        ("4. Neither high", 2, 0.2, 0.3),
    ]
    assert sum(r[1] for r in got) == len(RISKS)


def test_scorecard_orders_models(spark):
    m = spark.createDataFrame(
        [("obesity", 0.1, 0.2, 0.3, 0.4, 0.91234, 0.5), ("combined", 0.1, 0.2, 0.66666, 0.4, None, 0.5),
         ("diabetes", 0.1, 0.2, 0.3, 0.4, 0.5, 0.5)],
        "model string, precision double, recall double, f1_score double, accuracy double, roc_auc double, "
        "log_loss double",
    )
    assert [tuple(r) for r in reports.model_scorecard(m).collect()] == [
        ("combined", None, 0.667), ("diabetes", 0.5, 0.3), ("obesity", 0.912, 0.3)]
