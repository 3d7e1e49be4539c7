"""Plan checks: equi-joins instead of nested loops, no Python outside the
XML jobs, and column pruning down to the Parquet scan."""

import pytest

from loomkit.plans import accounts, listings, members, org_tree, ratings


def plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_delete_subtree_plan(spark, sf_tiny):
    text = plan_text(org_tree.org_tree_delete_subtree(spark, sf_tiny, write=False))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


NO_PYTHON = [members.form_posts_decode, members.registration_validate, members.member_login,
             ratings.movie_rating_stats, ratings.ratings_daily_series, listings.description_tf_idf,
             listings.description_tokenize, org_tree.org_tree_subtree, accounts.vpn_role_backfill_counts]


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_udfs(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan_text(accounts.backfill_candidates(spark, sf_tiny))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "first_name" not in schema and "created_at" not in schema and "vpn_client_role" in schema


def test_hot_key_aggregates_are_partial(spark, sf_tiny):
    text = plan_text(ratings.movie_rating_stats(spark, sf_tiny))
    assert text.count("Aggregate(") >= 4
