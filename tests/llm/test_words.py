"""What Python workers keep from one task to the next."""

import weakref
from types import SimpleNamespace

import pyarrow as pa
from pyspark import TaskContext

from farebox.llm.words import kept_by_worker, text_blocks


class Vocabulary:
    pass


def test_a_kept_object_goes_when_a_task_that_does_not_use_it_reads_texts(monkeypatch):
    task = [0]
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(taskAttemptId=lambda: task[0]))
    texts = pa.record_batch({"text": ["one", "two words"]})
    built = []
    for task[0] in (1, 2):
        built.append(weakref.ref(kept_by_worker(("vocabulary",), Vocabulary)))
        assert list(text_blocks(iter([texts]))) == [texts]
    assert built[0]() is built[1]() is not None
    task[0] = 3
    assert list(text_blocks(iter([texts]))) == [texts]
    assert built[0]() is None
