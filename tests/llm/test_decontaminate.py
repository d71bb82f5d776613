"""Benchmark passages in texts: whole, edited, shifted and absent. All passages are made up for the test."""

import random

import pyarrow as pa

from panelprep.llm.decontaminate import benchmark_items, benchmark_windows, matches

ITEM = "Which of the seven invented rivers of the plain carries the most water in spring, and why did the settlers never build a bridge over it?"
OTHER = "A baker sells forty loaves in the morning and half as many at noon; how many are left if the oven holds one hundred and ten of them?"


def test_passages(spark, docs):
    words = ITEM.split()
    filler = "Nothing here repeats any known question at all. " * 30
    texts = [
        filler + ITEM + filler, ITEM.upper().replace(" ", "\n"), filler + ITEM.replace("invented", "invnted").replace("bridge", "brigde"),
        filler + " ".join(words[4:]), filler, "", None, " ".join(reversed(words)), OTHER + filler + ITEM, " ".join(words[:5]) + filler,
    ]
    items = spark.createDataFrame([(1, ITEM), (2, OTHER), (3, "short"), (4, None), (1, ITEM)], "item_id long, text string")
    table = docs(texts)
    found = table.select("doc_id", benchmark_items(table, items).alias("items")).orderBy("doc_id").collect()
    assert [row["items"] for row in found] == [[1], [1], [1], [1], [], [], [], [], [1, 2], []]


def test_no_benchmark(spark, docs):
    table = docs(["some text that is long enough to hold grams", None])
    assert table.select(benchmark_items(table, spark.createDataFrame([], "item_id long, text string"))).collect() == [([],), ([],)]


def test_short_items_must_occur_exactly(spark, docs):
    items = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Is it art, sir?"), (3, "yes"), (4, "What is the capital of Peru?")], "item_id long, text string")
    texts = ["So what is the CAPITAL of Peru", "what is the capital of Persia", "this is it art sirs", "Is it - art, sir", "yes", None, "x " * 100_000 + "is it art sir"]
    table = docs(texts)
    find = lambda **options: [row[0] for row in table.orderBy("doc_id").select(benchmark_items(table, items, **options)).collect()]
    assert find() == [[1, 4], [], [], [2], [], [], [2]]
    assert find(shortest=3)[4] == [3]


def least_edits(window, text):
    """Edits between a window and the part of the text that is most like it, by the full alignment table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(window, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_edited_passages_equal_a_full_alignment():
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 9)))
    items = [" ".join(word() for _ in range(count)) for count in (8, 12, 20)]
    texts = []
    for edits in range(24):
        letters = list(draw.choice(items))
        for _ in range(edits // 2):
            at = draw.randrange(1, len(letters) - 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "k", "m"])
        texts.append(" ".join([word(), word(), "".join(letters), word()]))
    windows = benchmark_windows([0, 1, 2], items)
    found = set(zip(*map(lambda column: column.tolist(), matches(windows, pa.array(texts, pa.large_string())))))
    expected = set()
    for letters, length, budget, item in zip(windows.letters, windows.lengths, windows.budgets, windows.items):
        window = letters[:length].tobytes().decode()
        expected |= {(i, int(item)) for i, text in enumerate(texts) if least_edits(window, text) <= budget}
    assert found == expected and 8 <= len(found) < len(texts)
