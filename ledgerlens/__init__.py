"""ledgerlens: Spark jobs for searching, aggregating, investigating and masking
payment, log and audit data.

The library is a set of plain functions.  Column builders live in
``ledgerlens.functions``; DataFrame-to-DataFrame operators in
``ledgerlens.operators``; readers, writers and the table catalog in
``ledgerlens.sources``; ready-made jobs over the banking tables in
``ledgerlens.plans``; and Structured Streaming jobs in ``ledgerlens.streaming``.
"""

__version__ = "0.1.0"
