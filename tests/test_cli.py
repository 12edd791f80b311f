"""The command line, run in-process on a small landing folder written here."""

import os

from lakeprep.__main__ import main
from lakeprep.session import work_path

# Made-up trip file with a junk fare and a zero-padded key.
LINES = "PULocationID,trip_type,payment_type,fare_amount,congestion_surcharge\n7,1,1,10.5,0\n7,1,1,oops,0\n007,1,1,2,\n"


def test_stage_then_gold(spark):
    landing, staging, gold = work_path(spark, "t-cli"), work_path(spark, "t-cli-stage"), work_path(spark, "t-cli-gold")
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    os.makedirs(local)
    with open(os.path.join(local, "a.csv"), "w") as f:
        f.write(LINES)
    assert main(["stage-plain", landing, staging]) == 0
    assert main(["build-gold", staging, gold]) == 0
    rows = {(r[0], r[1], r[2]): r[3] for r in spark.read.parquet(gold).collect()}
    assert rows == {("7", "1", "1"): 10.5, ("007", "1", "1"): 2.0}
