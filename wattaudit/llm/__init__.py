"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator of the kind ``DataFrame -> DataFrame``;
``queries`` applies them to whole tables with production settings. Nothing
outside this subpackage imports it.
"""
