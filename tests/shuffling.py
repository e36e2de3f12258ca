"""Test helper for counting the rows a DataFrame shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and sum the records written by all shuffles that include the column."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    visited = set()
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "ReusedExchange":
            stack.append(node.child())
        elif node.id() not in visited:
            visited.add(node.id())
            if name == "Exchange" and column in list(node.schema().fieldNames()):
                total += node.metrics().apply("shuffleRecordsWritten").value()
            children = node.children()
            stack += [children.apply(i) for i in range(children.size())]
    return total
