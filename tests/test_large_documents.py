"""Claim documents that are very long or use JSON in unusual ways."""

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlake.operators import ingest

LINES = 450_000

#: Run apart from the other tests, in a JVM whose whole heap is about as large as the document.
LOAD = """
import sys
from pyspark.sql import SparkSession, functions as F
from spendlake.operators.pieces import read_claim_files
spark = (SparkSession.builder.master("local[4]").config("spark.driver.memory", "600m")
         .config("spark.sql.files.maxPartitionBytes", "16m").config("spark.ui.enabled", "false").getOrCreate())
found = read_claim_files(spark, sys.argv[1])
print("PROBLEMS", found.problems.count())
print("FOUND", *found.lines.agg(F.count("*"), F.sum("idDocumento"), F.min(F.length("fornecedor"))).first())
"""


def test_a_document_as_large_as_the_heap_loads_whole(workdir):
    """The document is made up: one line of many claims with a long supplier name."""
    path = os.path.join(workdir, "year.json")
    with open(path, "w") as fh:
        fh.write('{"dados": [')
        for i in range(1, LINES + 1):
            fh.write(f'{"," if i > 1 else ""}{{"idDocumento": {i}, "fornecedor": "{"x" * 1300}"}}')
        fh.write("]}")
    assert os.path.getsize(path) > 560 << 20
    # Not as a child of this process's own JVM.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")}
    env["PYTHONPATH"] = os.pathsep.join(p for p in sys.path if p)
    ran = subprocess.run([sys.executable, "-c", LOAD, path], env=env, capture_output=True, text=True, timeout=600)
    assert "PROBLEMS 0" in ran.stdout and f"FOUND {LINES} {LINES * (LINES + 1) // 2} 1300" in ran.stdout, ran.stderr[-2000:]


#: Made-up documents whose braces, quotes and lists are easily misread when a document is read in pieces.
ODD_DOCUMENTS = [
    r'{"dados": [{"lote": 1.10, "trecho": "say \"5\": 7", "passageiro": {"a": 1}}, "{\"lote\": 1}", 5]}',
    '{"dados": [], "dados": [{"lote": "1", "lote": 2}]}',
    '{"dados": [{"lote": 3}]} 1',
    '{"dados": [{"lote": 5},{"lote": 6},{"lote": 7}]}{',
    "{",
    '{"dados": [{"lote": 8},{"lote": 9},',
    '{"x":[{"lote": 10},{"lote": 11},{"lote":12}],"dados":[{"lote": 13},{"lote": 14},3,{"lote":15},{"lote": 16},{"a":[{}]},{"lote":17}],"y":[{"lote":18},{"lote":19}]}',
    '{"dados": [{"fornecedor": "a{b},{"},{"fornecedor": "{},"}, {"lote": 20, "x":[1,2]} , {"lote":21}]}',
    '{"dados": [{"lote": 22},{"lote": 023},{"lote": 24}]}',
    '{"dados":{"a":{"lote":1},"b":{"lote":2}}}',
    r'{"dados":[{"fornecedor":"\\"},{"fornecedor":"\\\"},{"},{"lote":25}]}',
    '{"dados":[{"lote":26}},{"lote":27}]}',
    '{"dados":[{"a":1}],"b":[[1},{"lote":29},{"lote":30}]}',
    '{"dados":[{"lote":31},{"lote":32},],"x":1}',
    '{"dados":[{"lote":31},{"lote":32}],"dados":[{"lote":33},{"lote":34}]}',
    '{"dados":[{"trecho":"' + "{}, " * 40 + '"},{"lote":35},{"lote":36}]}',
    "[]",
    " \n",
]


def test_documents_keep_number_text_and_tell_text_from_objects(spark):
    """Made-up documents with odd but valid JSON."""
    bodies = [
        r'{"dados": [{"lote": 1.10, "numero": 1e5, "trecho": "say \"5\": 7", "passageiro": {"a": 1}, "valorLiquido": -0.505}, "{\"lote\": 1}", 5]}',
        '{"dados": [], "dados": [{"lote": "1", "lote": 2}]}',
        '{"dados": [{"lote": 3}]} 1',
        '{"dados": [{"lote": 01}]}',
        '[{"dados": [{"lote": 4}]}]',
        None,
    ]
    docs = spark.createDataFrame([(str(i), None, b) for i, b in enumerate(bodies)], "file_name string, received_at timestamp_ntz, body string")
    rows = ingest.claims_from_documents(docs).select("lote", "numero", "trecho", "passageiro", F.col("valorLiquido").cast("string")).collect()
    assert sorted(map(tuple, rows)) == [("1.10", "1e5", r'say "5": 7', None, "-0.51"), ("2", None, None, None, None)]
    reasons = {r.file_name: r.reason for r in ingest.document_problems(docs).collect()}
    assert reasons == {"2": "unparseable", "3": "unparseable", "4": "no_dados", "5": "unparseable"}
