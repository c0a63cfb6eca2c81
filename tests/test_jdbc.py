"""The JDBC reader's options and casts, checked against a stand-in for the database reader.

No database is started: the stand-in records the options Spark would receive and answers
with small frames built here (made up for the test).
"""

from __future__ import annotations

import datetime as dt

from quarry.plans.weblog import ingest_from_database
from quarry.sources.jdbc import read_jdbc_ranges


class _Reader:
    def __init__(self, owner):
        self.owner = owner
        self.opts = {}

    def format(self, name):
        assert name == "jdbc"
        return self

    def options(self, **opts):
        self.opts.update(opts)
        return self

    def load(self):
        self.owner.calls.append(dict(self.opts))
        if "query" in self.opts:
            return self.owner.spark.createDataFrame([(3, 250)], "lo long, hi long")
        return self.owner.table


class _FakeSession:
    def __init__(self, spark, table):
        self.spark, self.table, self.calls = spark, table, []

    @property
    def read(self):
        return _Reader(self)


def test_parallel_ranges_with_bounds_from_the_database(spark):
    visit = (1, 42, "10.0.0.1", dt.datetime(2016, 1, 1), 101003, "u", None, None, None)
    table = spark.createDataFrame([visit], "visit_id long, visitor_id long, client_ip string, "
                                           "visit_time timestamp, page_type int, visiturl string, "
                                           "page_title string, referrer string, user_agent string")
    fake = _FakeSession(spark, table)
    # The URL, user name and password are made up for the test.
    rows = ingest_from_database(fake, "jdbc:example://db/law", "law", "reader", "secret", num_partitions=16)
    bounds_call, read_call = fake.calls
    assert "MIN(visit_id)" in bounds_call["query"] and bounds_call["user"] == "reader"
    assert read_call["partitionColumn"] == "visit_id" and read_call["numPartitions"] == "16"
    assert (read_call["lowerBound"], read_call["upperBound"]) == ("3", "250")
    assert read_call["password"] == "secret" and read_call["dbtable"] == "law"
    assert dict(rows.dtypes)["page_type"] == "string"
    assert rows.first().page_type == "101003"


def test_given_bounds_skip_the_lookup(spark):
    fake = _FakeSession(spark, spark.createDataFrame([(1, 7)], "visit_id long, page_type int"))
    df = read_jdbc_ranges(fake, "jdbc:example://db", "t", "u", "p", "visit_id", 4, lower=0, upper=10,
                          as_text=("page_type",))
    assert len(fake.calls) == 1 and fake.calls[0]["lowerBound"] == "0"
    assert df.first().page_type == "7"
