"""Extract the main text of web pages with a recurrent block classifier.

``leaves`` parses a page into text nodes, ``lstm`` implements the bidirectional LSTM that labels them,
``lessons`` generates training examples, and ``extraction`` provides the Spark entry points.
"""

from orderloom.llm.main_text.extraction import extract, train

__all__ = ["extract", "train"]
