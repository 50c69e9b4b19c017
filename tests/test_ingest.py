import pytest
from pyspark.sql import Row

from keyroute.plans import ingest
from keyroute.plans.result_sql import result_sql
from keyroute.sources.order_files import parse_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["ingest_orders", "ingest_file_report"])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_result_sql(spark, request, which, name, workdir):
    base = request.getfixturevalue(which)
    job = getattr(ingest, name)
    df = job(spark, base, out_dir=workdir) if name == "ingest_orders" else job(spark, base)
    assert_same_rows(df, base, result_sql(name))


def test_line_rules(spark):
    lines = [  # made-up batch file lines covering each rule
        (1, " Order_ID , Price , Product_ID\r"), (2, "1,2.5,3"), (3, "   "), (4, "  # note"),
        (5, '"4","5e1","6"'), (6, "7,n/a,8"), (7, "9,1.0"), (8, "10,1,2,3"), (9, "2147483648,1,2"),
        (10, "１,2,3"), (11, "-5,+1.5E-2,-7\r"), (12, "order_id,price,product_id"), (13, ""),
        (14, "0000000000001,1,2")]
    df = spark.createDataFrame([Row(file_name="f", line_no=n, line=t) for n, t in lines])
    got = {r["line_no"]: (r["kind"], r["reason"], r["order_id"], r["price"], r["product_id"])
           for r in parse_lines(df).collect()}
    assert got[1][0] == "skipped" and got[3][0] == "skipped" and got[4][0] == "skipped" and got[13][0] == "skipped"
    assert got[2] == ("valid", None, 1, 2.5, 3)
    assert got[5] == ("valid", None, 4, 50.0, 6)
    assert got[6][:2] == ("quarantined", "bad_price")
    assert got[7][:2] == ("quarantined", "field_count")
    assert got[8][:2] == ("quarantined", "field_count")
    assert got[9][:2] == ("quarantined", "bad_order_id")
    assert got[10][:2] == ("quarantined", "bad_order_id")
    assert got[11][0] == "valid" and got[11][2] == -5 and got[11][4] == -7
    assert got[12][:2] == ("quarantined", "bad_order_id")
    assert got[14] == ("valid", None, 1, 1.0, 2)
