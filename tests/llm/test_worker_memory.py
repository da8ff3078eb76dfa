"""What Python workers keep between tasks."""

from kerbside.llm import blocks, streaming_bpe
from kerbside.llm.bpe_files import tokenizer_path


class Task:
    def __init__(self, stage: int):
        self.stage = stage

    def stageId(self) -> int:
        return self.stage


def _task_of(stage: int, monkeypatch, spark) -> streaming_bpe.WordEncoder:
    """The encoder that a task of this stage finds in the worker."""
    monkeypatch.setattr(blocks.TaskContext, "get", lambda: Task(stage))
    found = []
    rows = spark.range(1)
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, function, schema: list(function(iter([]))))

    def batches(parts):
        found.append(streaming_bpe._encoder(tokenizer_path("word_bpe_49k.json")))
        return parts

    blocks.map_in_small_batches(rows, batches, "id bigint")
    return found[0]


def test_an_encoder_serves_one_stage_and_goes_with_it(spark, monkeypatch):
    first = _task_of(1, monkeypatch, spark)
    assert _task_of(1, monkeypatch, spark) is first
    assert _task_of(2, monkeypatch, spark) is not first


def test_known_words_hold_their_ids_as_bytes():
    encoder = streaming_bpe.WordEncoder(tokenizer_path("word_bpe_49k.json"))
    run, words = encoder.ids(["streetlight,", "streetlight ,"])
    assert run.tolist() == words.tolist()
    assert all(isinstance(ids, bytes) for ids in encoder.word_ids.values())
