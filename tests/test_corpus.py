# A made-up tagged corpus: a document start, an IOB1-style I-LOC after a blank line, a CRLF line and a bad line.
LINES = [
    "-DOCSTART- -X- -X- O",
    "",
    "Mira NNP B-NP B-PER",
    "Holt NNP I-NP I-PER",
    "visited VBD B-VP O",
    "Oslo NNP B-NP B-LOC\r",
    "",
    "Bergen NNP B-NP I-LOC  ",
    "waited VBD B-VP O",
    "",
    "broken\tline",
    "x NN B-NP O",
]


def _lines(spark):
    return spark.createDataFrame([(7, i, l) for i, l in enumerate(LINES)], "file_id long, line_no long, line string")


def test_rank_within_groups_spans_partitions(spark):
    from annolytics.operators.ranking import rank_within_groups

    rows = [("a" if i % 3 else "b", i % 17, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = rank_within_groups(df, ["g"], ["v", "id"], [True, False], partitions=7)
    for g in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want = {r[2]: i + 1 for i, r in enumerate(mine)}
        assert {r.id: r.rank for r in got.where(f"g = '{g}'").collect()} == want
