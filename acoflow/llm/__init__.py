"""Jobs that prepare text for training language models.

Each module holds one operator over a table of texts (columns `doc_id`, `text`
and whatever else the table carries) and a job function taking
`(spark, location)` that applies it to a whole table. Words are runs of
characters other than space, tab, newline, vertical tab, form feed and
carriage return, in every module.
"""
