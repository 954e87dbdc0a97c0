"""Prepare text corpora for language model training.

Document tables have an integer `doc_id` and a string `text`; embedding tables have an integer `vec_id` and an array
`embedding`. When text is split into words, invalid UTF-8 bytes are treated as U+FFFD.

The rest of the library does not depend on this package.
"""
