"""The external shuffle keeps every row, fills shards evenly and really shuffles."""

from collections import Counter, defaultdict

from hirelens.llm.shuffled_shards import read_shards, write_shuffled
from tests.llm.samples import SCHEMA, rows


def shuffled(spark, docs, folder, **options):
    write_shuffled(docs, folder, **options)
    return read_shards(spark, folder, 8)


def test_every_row_has_one_place(spark, scratch):
    docs = spark.createDataFrame(rows() * 5, SCHEMA).toDF("doc_id", "text", "first", "total", "place_of_bucket")
    table = shuffled(spark, docs, f"{scratch}/small", bucket_bytes=60_000)
    assert sorted(map(repr, table.drop("shard", "slot").collect())) == sorted(map(repr, docs.collect()))
    slots = defaultdict(list)
    for row in table.collect():
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    sizes = sorted(map(len, slots.values()))
    assert sizes[-1] - sizes[0] <= 1


def test_neighbours_and_copies_are_spread(spark, scratch):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'copy', 'text ' || id) AS text")
    table = shuffled(spark, docs, f"{scratch}/spread", bucket_bytes=20_000)
    placed = [row.doc_id for row in table.orderBy("shard", "slot").collect()]
    assert sum(abs(a - b) < 10 for a, b in zip(placed, placed[1:])) < 60
    copies = Counter(row.shard for row in table.filter("text = 'copy'").collect())
    assert len(copies) == 8 and max(copies.values()) < 1.4 * min(copies.values())


def test_empty_table(spark, scratch):
    assert shuffled(spark, spark.createDataFrame([], SCHEMA), f"{scratch}/none").count() == 0
