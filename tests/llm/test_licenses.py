"""Tests for license detection, using synthetic notices with wording not seen in training."""

import re
from dataclasses import replace

import pytest

from hailgrid.llm import licenses, queries

NOTICES = {
    "Widgets is released under the MIT license, see the file COPYING.": "MIT",
    " * Licensed under the Apache License, Version 2.0 (the\n * 'License'); you may": "Apache",
    "# you can redistribute it and/or modify it under the terms of the GNU General Public\n"
    "# License as published by the Free Software Foundation; either version 2": "GPL",
    "The parser is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that these conditions hold:": "BSD",
    "Photo by A. Person, licensed under CC BY-SA 4.0.": "CC-BY-SA",
    "These slides are licensed under CC BY 4.0": "CC-BY",
    "COPYRIGHT 2020 EXAMPLE LTD. ALL RIGHTS RESERVED.": "Proprietary",
    "This code is licensed under the Frobnicate Community License, version 9.": "unknown",
}

SAMPLE_LINES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return licenses.train_license_model(queries.read_corpus(spark, small_dir))


def test_training_is_independent_of_partitioning(spark, small_dir, model):
    repartitioned = queries.read_corpus(spark, small_dir).repartition(3)
    assert licenses.train_license_model(repartitioned) == model
