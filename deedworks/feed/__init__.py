"""Normalize the wide deal feed into records: parsing, validation and one builder per table.

Row-level builders take the output of ``parse_feed`` and return DataFrames; the load supplies the id columns
to pass through. The ``build_<table>`` jobs run a single builder on the ``deal_feed`` table of a data
directory, to preview a delivery before it is loaded.
"""
