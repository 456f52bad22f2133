"""Operators that prepare text corpora for training language models."""

import sys

from vitalake.runtime import ship_module

ship_module(sys.modules[__name__])
