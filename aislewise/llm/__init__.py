"""Preparation of text, vectors, web pages and chats for training language models.

Each module holds one operation on DataFrames; ``aislewise.llm.jobs`` applies them, with
production settings, to the tables of a data folder. Nothing outside this package needs it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that these need not have
# it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
