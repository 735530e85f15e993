"""Links, hashtags and mentions found in single texts."""

import pytest
from pyspark.sql import functions as F

from keyday.jobs.requests import shared_entities_in

# Texts made up for the test.
CASES = [
    ("See HTTPS://a.example/x?b=1). #One #one @Bob", {("link", "HTTPS://a.example/x?b=1"), ("hashtag", "#one"), ("mention", "@bob")}),
    ("https://a.example/#inside mail@host a#b ##c", {("link", "https://a.example/#inside"), ("hashtag", "#c")}),
    ("http:// #Éa_1!", {("link", "http://"), ("hashtag", "#éa_1")}),
    ("http://a#_ http://a/#_", {("link", "http://a"), ("link", "http://a/"), ("hashtag", "#_")}),
    ("# @ http:/x", set()),
    ("", set()),
    (None, set()),
]


@pytest.mark.parametrize("text, want", CASES)
def test_entities_of_a_text(spark, text, want):
    row = spark.createDataFrame([(text,)], "text string").select(shared_entities_in(F.col("text")).alias("found")).first()
    assert sorted(tuple(e) for e in row.found) == sorted(want)
