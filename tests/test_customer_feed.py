"""Customer feed scans, quality checks and cleansing."""

from __future__ import annotations

import pytest
from lakeforge.sources import customer_feed as feed


# Feed lines made up for the test, covering the defects the feed is known to carry.
LITERAL_FEED = [
    "1,Ada,Reed,55,Writer",
    "1,Ada,Reed,55,Writer",
    "2,Bo,Lund,30,Firefighter",
    "2,Bo,Lund,41,Firefighter",
    "3,Cy,,62,Therapist",
    "4,Di,Moss,28,",
    ",Ed,Nash,47,Musician",
    "six,Flo,Orr,39,Pilot",
    "7,Gus,Pike,24",
    '8,Hal,"Moss, Jr.",4O,Chef',
    '9,Ivy,"Lane, Jr.",33,Chef',
    "10,Jo,Kay,40000,Nurse",
    "11,Kim,Lee,30,Chef,extra",
    "",
    "trailer_data:end of file",
]


def literal_lines(spark):
    return spark.createDataFrame([(x,) for x in LITERAL_FEED], "line string")


def test_literal_split(spark):
    parsed = feed.parse_feed_lines(literal_lines(spark))
    assert parsed.count() == 14  # the empty line is ignored
    bad = {r["line"] for r in parsed.where("malformed").collect()}
    assert bad == {
        "six,Flo,Orr,39,Pilot", "7,Gus,Pike,24", '8,Hal,"Moss, Jr.",4O,Chef', "10,Jo,Kay,40000,Nurse",
        "11,Kim,Lee,30,Chef,extra", "trailer_data:end of file",
    }
    ivy = parsed.where("id = 9").first()
    assert ivy["custlname"] == "Lane, Jr." and not ivy["malformed"]
    # The split does not depend on the projection.
    assert feed.accepted(parsed).count() == feed.accepted(parsed).select("id").count() == 8


def test_very_long_quoted_field_parses(spark):
    from lakeforge.functions.parsing import split_quoted
    from pyspark.sql import functions as F

    long_name = "a,b" * 70_000
    line = spark.createDataFrame([(f'1,"{long_name}",x',)], "line string")
    assert line.select(split_quoted(F.col("line")).alias("f")).first()["f"] == ["1", long_name, "x"]
