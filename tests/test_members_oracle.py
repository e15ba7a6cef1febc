"""Friendship, profile and data-quality jobs against their SQL statements."""

import os

import pytest

from socialframe.plans import members as M
from tests.conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    (M.symmetric_friend_edges_job, M.SYMMETRIC_EDGES_SQL),
    (M.friendship_degrees_job, M.FRIENDSHIP_DEGREES_SQL),
    (M.mean_friend_degree_job, M.MEAN_FRIEND_DEGREE_SQL),
    (M.friend_counts_text_order_job, M.FRIEND_COUNTS_TEXT_ORDER_SQL),
    (M.friendless_profiles_job, M.FRIENDLESS_PROFILES_SQL),
    (M.repeated_friendships_job, M.REPEATED_FRIENDSHIPS_SQL),
    (M.friendships_by_year_job, M.FRIENDSHIPS_BY_YEAR_SQL),
    (M.friendships_by_description_job, M.FRIENDSHIPS_BY_DESCRIPTION_SQL),
    (M.shared_names_job, M.SHARED_NAMES_SQL),
    (M.nationality_hobby_rollup_job, M.NATIONALITY_HOBBY_ROLLUP_SQL),
    (M.country_code_counts_job, M.COUNTRY_CODE_COUNTS_SQL),
    (M.hobby_weights_job, M.HOBBY_WEIGHTS_SQL),
    (M.dangling_references_job, M.DANGLING_REFERENCES_SQL),
    (M.nationality_friendship_matrix_job, M.NATIONALITY_FRIENDSHIP_MATRIX_SQL),
    (M.hobby_visit_counts_job, M.HOBBY_VISIT_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_member_job_matches_sql(spark, folder_name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))
