"""Adding an assignment list to the published attribution, against computing it anew."""

from collections import Counter

import pytest

from acoflow.operators.arrivals import newest_list
from acoflow.operators.members import MEMBER_RISK_COLUMNS
from acoflow.plans import builds
from acoflow.plans.frames import Frames
from acoflow.sources.publish import read_parts


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def root(spark, tmp_path):
    spark.conf.set("spark.acoflow.publish.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("spark.acoflow.publish.dir")


def test_only_changed_years_are_written_and_the_table_equals_a_full_build(spark, data_dir, root):
    location = f"{data_dir}/sf0.001"
    report = {row.year: row for row in builds.incremental_attribution(spark, location).collect()}
    fr = Frames(spark, location)
    built = fr.member_risk.select(*MEMBER_RISK_COLUMNS)
    published = read_parts(built, root, builds.ATTRIBUTION_TABLE)
    assert rows_of(published) == rows_of(built)

    lists = fr.raw("assignments")
    before = Frames(spark, location, {"assignments": lists.where(lists.file_name != newest_list(lists))})
    old, new = ({(r.person_id, r.year_month): (r.file_name, r.is_assigned) for r in f.assigned.collect()} for f in (before, fr))
    changed = Counter(r.year_month[:4] for r in fr.spine.collect()
                      if old.get(key := (r.person_id, r.year_month), (None, False)) != new.get(key, (None, False)))
    assert {year: row.changed_months for year, row in report.items() if row.changed_months} == changed
    assert changed and sum(row.member_months for row in report.values()) == fr.spine.count()
    manifest = spark.read.json(f"{root}/_manifest/{builds.ATTRIBUTION_TABLE}").collect()
    assert Counter(row.part for row in manifest) == Counter([*report, *changed])

    builds.incremental_attribution(spark, location)
    assert rows_of(read_parts(built, root, builds.ATTRIBUTION_TABLE)) == rows_of(built)
