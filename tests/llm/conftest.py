import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if a pickled task references an ordermart module that is not shipped to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"ordermart\.(?!llm)\w+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
