"""Streaming jobs that write to tables, and operators that keep state across micro-batches.

Windowed aggregations and joins use Spark's built-in stateful operators. Logic that has no built-in
operator is written as batch queries over a micro-batch and a :class:`~.state.State`. These queries
stay in the JVM, pre-aggregate before the shuffle and can split hot keys, none of which a per-key
state function can do.
"""
