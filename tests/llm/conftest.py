from tests import conftest as shared

spark = shared.spark
