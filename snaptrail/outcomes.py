"""Row-level outcomes of comparing two snapshots."""

UNCHANGED = "UNCHANGED"
CORRECTED = "CORRECTED"
NEW = "NEW"
DELETED = "DELETED"
NEW_AMBIGUOUS = "NEW_AMBIGUOUS"
DELETED_AMBIGUOUS = "DELETED_AMBIGUOUS"

OUTCOMES = (UNCHANGED, CORRECTED, NEW, DELETED, NEW_AMBIGUOUS, DELETED_AMBIGUOUS)
INSERTIONS = (NEW, NEW_AMBIGUOUS)
DELETIONS = (DELETED, DELETED_AMBIGUOUS)
AMBIGUOUS = (NEW_AMBIGUOUS, DELETED_AMBIGUOUS)

# Summaries count each outcome in a column of the same name.
COUNT_COLUMNS = tuple(outcome.lower() for outcome in OUTCOMES)
