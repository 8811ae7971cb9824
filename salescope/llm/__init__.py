"""Jobs that prepare a text corpus for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text`` and
any other columns); ``salescope.llm.jobs`` applies them to a folder of tables.
"""
