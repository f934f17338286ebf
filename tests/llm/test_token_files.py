import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tessera.llm import token_files
from tessera.llm.bpe import read_tokenizer
from tessera.llm.token_files import EliasFano, read_token_files, write_token_files


@pytest.mark.parametrize("values", [[0], [0, 0, 0], [0, 5, 5, 6, 2**40], [0, 1, 2**64 - 2], list(range(0, 9000, 7)), [0] * 700 + [10**6]])
def test_elias_fano_round_trip(values):
    packed = EliasFano.from_bytes(memoryview(EliasFano.of(np.array(values, np.uint64)).to_bytes()))
    assert packed.select(0, len(values)).tolist() == values
    assert [packed.select(k).tolist() for k in range(len(values))] == [[v] for v in values]
    assert all(packed.select(k, n).tolist() == values[k:k + n] for k in range(0, len(values), 97) for n in (2, 300) if k + n <= len(values))


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(0, 1000, 10_000))
    assert len(EliasFano.of(values).to_bytes()) * 8 < 10_000 * (2.5 + np.log2(500))


def read(spark, path):
    return [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, path).collect()]


def expected(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    out, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((doc_id, start, ids))
        start += len(ids)
    return out


def rows_with_odd_ones():
    rng = random.Random(2)
    rows = [(rng.randrange(-2**62, 2**62), " ".join(rng.choice(["The", "cat,", "sat!", "é"]) for _ in range(rng.randrange(60))), "x") for _ in range(300)]
    rows += [(5, None, None), (6, "", None), (7, "same", None), (7, "same", None), (7, "other", None), (None, "no id", None), (None, None, None), (8, "long " * 5000, None)]
    return rows


def test_files_give_all_documents_back(spark, tmp_path):
    rows = rows_with_odd_ones()
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), str(tmp_path / "t"), read_tokenizer(), 2)
    assert sorted(read(spark, str(tmp_path / "t")), key=lambda r: r[1]) == expected(rows)


def test_one_task_writes_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 1)
    rows = [(k, f"word{k} " * 150_000, None) for k in range(12)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(1), str(tmp_path / "t"), read_tokenizer(), 2)
    assert any("-c001" in f.name for f in (tmp_path / "t").glob("part-*"))
    assert sorted(read(spark, str(tmp_path / "t")), key=lambda r: r[1]) == expected(rows)


def test_files_are_read_in_the_order_of_their_numbers():
    names = ["a/part-00002-x-c000.txt", "a/part-99999-x-c1000.txt", "a/part-100000-x-c000.txt", "a/part-00002-x-c1000.txt", "a/part-00002-x-c999.txt"]
    assert sorted(names, key=token_files.file_place) == [names[0], names[4], names[3], names[1], names[2]]


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), read_tokenizer(), 2)
    assert read(spark, str(tmp_path / "t")) == []


def test_cut_off_file_is_an_error(spark, tmp_path):
    write_token_files(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), str(tmp_path / "t"), read_tokenizer(), 2)
    part = next((tmp_path / "t").glob("part-*"))
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / part.name).write_bytes(part.read_bytes()[:-20])
    with pytest.raises(PySparkException, match="cut off"):
        read(spark, str(tmp_path / "cut"))


def test_tokenizers_that_keep_spaces_encode_whole_texts(spark, tmp_path):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.createDataFrame([(1, "some  text\n here")], "doc_id long, text string"), str(tmp_path / "t"), read_tokenizer(path), 50256)
    ids = Tokenizer.from_file(path).encode("some  text\n here", add_special_tokens=False).ids
    assert read(spark, str(tmp_path / "t")) == [(1, 0, ids + [50256])]
