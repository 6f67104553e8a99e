"""Type migrations: deterministic columns against reference SQL, random columns by their bounds."""

from tests.compare import assert_same
from versionary.plans import migration
from versionary.plans.staff_sql import DEDUP_CTE
from versionary.sources.tables import Workspace

STAFF_DIM_SHIFTED = """
SELECT key, first_name, last_name, home_organization, pay_rate_type, pay_rate, title_description,
       home_organization_description, organization_level, type_of_representation, gender,
       begin_date - INTERVAL 5 HOUR AS begin_date, end_date - INTERVAL 5 HOUR AS end_date, version, most_recent
FROM staff_dim
"""

ROSTER_TYPED = "WITH" + DEDUP_CTE + """
SELECT first_name, last_name, home_organization, pay_rate_type, pay_rate, title_description,
       home_organization_description, organization_level, type_of_representation, gender, snapshot_date
FROM dedup
"""


def _bounds(df):
    row = df.selectExpr("min(double_test)", "max(double_test)", "min(decimal_test)", "max(decimal_test)",
                        "count(double_test)", "count(decimal_test)", "count(*)").first()
    assert 0 <= row[0] and row[1] < 1
    assert 0 <= row[2] and row[3] <= 100
    assert row[4] == row[5] == row[6]


def test_staff_dim_migration(spark, sf001):
    out = migration.staff_dim_type_migration(spark, sf001, workspace=Workspace(spark))
    assert out.columns == migration.STAFF_DIM_ORDER
    assert str(out.schema["decimal_test"].dataType) == "DecimalType(10,2)"
    _bounds(out)
    assert_same(out.drop("double_test", "decimal_test"), sf001, STAFF_DIM_SHIFTED)
    first = sorted(out.select("key", "double_test").collect())
    assert first == sorted(out.select("key", "double_test").collect())


def test_roster_migration(spark, sf001):
    out = migration.roster_type_migration(spark, sf001, workspace=Workspace(spark))
    assert out.columns == migration.ROSTER_ORDER
    _bounds(out)
    assert_same(out.drop("double_test", "decimal_test"), sf001, ROSTER_TYPED)
