"""Check that approximate aggregations stay within their stated error bounds."""

from pytest import approx

from chatledger.plans.analytics import estimates
from chatledger.plans.quality.feeds import approx_column_profile
from tests.support import ask, rows


def approx_count(count):
    return approx(count, rel=0.05, abs=2)


def test_distinct_parties(spark, data_dir):
    exact = ask(
        data_dir,
        """SELECT ['day', 'month', '', 'total'][1 + grouping(m, d)], coalesce(d, m), count(*),
               count(DISTINCT sender_id), count(DISTINCT receiver_id)
           FROM (SELECT *, created_at::DATE AS d, date_trunc('month', d)::DATE AS m FROM messages)
           WHERE d IS NOT NULL
           GROUP BY ROLLUP (m, d)""",
    )
    result = rows(estimates.approx_distinct_parties(spark, data_dir))
    assert sorted(result) == [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in sorted(exact)
    ]


def test_income_quantiles(spark, data_dir):
    incomes = dict(
        ask(
            data_dir,
            """SELECT country, list(income::DOUBLE)
               FROM (SELECT country, amount(profile.income) AS income FROM current_rows)
               WHERE income IS NOT NULL
               GROUP BY country""",
        )
    )
    result = rows(estimates.approx_income_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        key: len(group) for key, group in incomes.items()
    }
    for country, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.25, 0.5, 0.9), quantiles, strict=True):
            assert value in incomes[country]
            assert sum(income < value for income in incomes[country]) <= (q + 0.01) * n
            assert sum(income <= value for income in incomes[country]) >= (q - 0.01) * n


def test_heavy_hitters(spark, data_dir):
    result = rows(estimates.approx_heavy_parties(spark, data_dir))
    for role in estimates.ROLES:
        exact = dict(
            ask(
                data_dir, f"SELECT {role}_id, count({role}_id) FROM messages GROUP BY 1"
            )
        )
        total = sum(exact.values())
        estimated = {
            user_id: count for row_role, user_id, count in result if row_role == role
        }
        assert {user for user in exact if exact[user] >= 0.005 * total} <= set(
            estimated
        )
        for user_id, count in estimated.items():
            assert exact[user_id] >= 0.003 * total
            assert abs(count - exact[user_id]) <= 0.001 * total


def test_column_profile(spark, data_dir):
    result = rows(approx_column_profile(spark, data_dir))
    assert len({row[:2] for row in result}) == 16
    for dataset, column, *metrics in result:
        string_metrics_sql = f"count(*) FILTER ({column} = ''), max(length({column}))"
        string_exprs = "NULL, NULL" if column.endswith("id") else string_metrics_sql
        agg_exprs = f"count(*), count(*) - count({column}), {string_exprs}, count(DISTINCT {column})"
        [(*exact, distinct_count)] = ask(data_dir, f"SELECT {agg_exprs} FROM {dataset}")
        assert metrics == [*exact, approx_count(distinct_count)]
