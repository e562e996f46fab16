"""Creating the star tables that are missing, whichever are there."""

import os
import shutil

import pytest

from tests.helpers import data_dir
from tripstar.jobs.loading import create_star_tables
from tripstar.session import new_scratch_dir


@pytest.mark.parametrize("present", [[], ["source_dim"], ["location_dim", "trip_fact"]])
def test_star_tables_are_created_beside_those_that_exist(spark, sf0001, present):
    folder = new_scratch_dir(spark, "some-tables").removeprefix("file:")
    os.makedirs(folder)
    for name in present:
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", folder)
    assert sorted(create_star_tables(spark, folder).collect()) == sorted(create_star_tables(spark, sf0001).collect())
