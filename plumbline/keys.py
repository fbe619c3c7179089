"""Composite keys shared by all joins and aggregations.

Element, type, local family and parameter ids are file-scoped. Project-wide rules (datum, parameter
names, family names) are evaluated per *snapshot*: the state of the project at a point in time.
This lets a single query plan audit many weeks of many projects at once.
"""

PROJECT_KEY = ["snapshot", "project_id"]
SECTION_KEY = [*PROJECT_KEY, "section"]
FILE_KEY = [*SECTION_KEY, "file_id"]
PROJECT_PARAMETER_KEY = [*PROJECT_KEY, "parameter_id"]
SNAPSHOT_FILE_KEY = ["snapshot", "file_id"]
SNAPSHOT_ELEMENT_KEY = [*SNAPSHOT_FILE_KEY, "element_id"]

ELEMENT_KEY = ["file_id", "element_id"]
TYPE_KEY = ["file_id", "type_id"]
LOCAL_FAMILY_KEY = ["file_id", "local_family_id"]
FILE_PARAMETER_KEY = ["file_id", "parameter_id"]

VERSION_KEY = ["family_id", "family_version_id"]
NAMED_VERSION_KEY = ["family_name", *VERSION_KEY]
