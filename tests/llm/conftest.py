import re

import pytest

from freshet.llm import staging
from freshet.llm.shipping import ship_library
from freshet.storage.workspace import materialize
from tests.support import get_physical_plan


@pytest.fixture(scope="package", autouse=True)
def library_on_executors(spark):
    ship_library(spark)


@pytest.fixture
def without_python(monkeypatch):
    """Fail if a staged table's plan uses Python workers or a cross join. Return the check for use on results."""

    def check_plan(df):
        assert not re.search(
            "EvalPython|InArrow|InPandas|ExistingRDD|Cartesian|NestedLoop",
            get_physical_plan(df),
        )
        return df

    monkeypatch.setattr(staging, "materialize", lambda df: materialize(check_plan(df)))
    return check_plan
