"""Every job with reference SQL returns exactly the rows that SQL states.

Jobs are found by convention: a module constant ``NAME_SQL`` states the
result of the module's function ``name``.
"""

import importlib

import pytest

from oracle import assert_same
from tidepool.plans import staff
from tidepool.streaming import jobs

MODULES = ["sales", "numbers", "fraud", "staff", "cabs", "market", "posts", "graphs"]
ALIASES = {"category_profit_sql1": "category_profit_sql"}
#: Reports that only a streaming job makes; their SQL joins that of batch jobs.
STREAMED = {"READING_WINDOWS_SQL": jobs.reading_window_monitor, "SALES_WINDOWS_SQL": jobs.sales_window_monitor,
            "ALLOWED_LATENESS_UPDATES_SQL": jobs.allowed_lateness_updates}


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tidepool.plans.{m}")
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_") and const not in STREAMED:
                name = const[:-4].lower()
                yield pytest.param(m, ALIASES.get(name, name), const, id=f"{m}.{name}")


CASES = list(_cases())


@pytest.mark.parametrize("module,func,const", CASES)
def test_matches_sql_on_odd_rows(spark, odd, module, func, const):
    mod = importlib.import_module(f"tidepool.plans.{module}")
    assert_same(getattr(mod, func)(spark, odd), odd, getattr(mod, const))


@pytest.mark.parametrize("module,func,const", CASES)
def test_matches_sql_at_small_scale(spark, sf001, module, func, const):
    mod = importlib.import_module(f"tidepool.plans.{module}")
    assert_same(getattr(mod, func)(spark, sf001), sf001, getattr(mod, const))


@pytest.mark.parametrize("module,const", [("numbers", "READING_WINDOWS_SQL"), ("sales", "SALES_WINDOWS_SQL"),
                                          ("numbers", "ALLOWED_LATENESS_UPDATES_SQL")])
def test_streamed_reports_match_sql(spark, sf001, module, const):
    sql = getattr(importlib.import_module(f"tidepool.plans.{module}"), const)
    assert assert_same(STREAMED[const](spark, sf001), sf001, sql) > 100


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_lookup_of_two_feeds_matches_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.evolving_lookup_stream(spark, tables), tables, staff.EVOLVING_LOOKUP_SQL)
