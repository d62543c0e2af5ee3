"""Jobs whose result plain SQL can state, compared with that SQL run in DuckDB."""

import duckdb
import pytest

from docspread.plans import fhir as R
from docspread.plans import forms as K

CASES = [
    (R.resource_versions_of_type, R.RESOURCE_VERSIONS_OF_TYPE_SQL, ["pid"]),
    (R.fhir_current_versions, R.CURRENT_VERSIONS_SQL, ["res_id"]),
    (R.fhir_state_as_of, R.STATE_AS_OF_SQL, ["res_id"]),
    (R.resolve_resource_references, R.REFERENCE_STRINGS_SQL, ["pid"]),
    (K.form_validation_summary, K.VALIDATION_SUMMARY_SQL, ["xform_id", "label"]),
]


def duck(base, sql):
    con = duckdb.connect()
    for t in ("hfj_res_ver", "hfj_forced_id", "logger_instance"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, odd_dir, mid_dir, job, sql, key, which):
    base = odd_dir if which == "odd" else mid_dir
    cols, rows = duck(base, sql)
    got = job(spark, base)
    assert got.columns == cols
    norm = lambda r: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and v.tzinfo else v for v in r)
    assert sorted(map(norm, got.collect()), key=repr) == sorted(map(norm, rows), key=repr)
