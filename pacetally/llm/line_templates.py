"""Remove boilerplate lines whose template recurs across documents, using only DataFrame functions.

Lines are parsed with the fixed-depth tree of He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree"
(2017). Tokens containing a digit are masked with wildcards to give a line's normalized *form*. The token count and
leading tokens determine its leaf. Within a leaf, similar forms share a template, whose variables are the positions
where they differ.

The paper inserts lines sequentially. This implementation never collects a whole leaf and is independent of row order.
A form that may differ in d tokens is split into d + 1 segments (*runs*), so similar forms always share at least one
run. Shared runs are only blocking keys for finding candidate *leaders*, the forms that represent templates. Each form
is compared with its candidates token by token and assigned to the most frequent similar one. All counts are partially
aggregated before the shuffle, and joins read materialized tables, so adaptive query execution can split partitions
skewed by a very common line or leaf. Texts are shuffled twice: to fetch tokens for comparison, and to be rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pacetally.llm.corpus import temp_column_name, row_key
from pacetally.sources.scratch import Workspace, cut_lineage

WILDCARD = "<*>"
# Initial number of candidate leaders per run, and its growth factor per iteration. Neither affects the result.
FIRST_PROPOSALS, PROPOSAL_GROWTH = 3, 16


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines and detecting recurring templates.

    The first ``depth`` tokens determine the leaf. Two forms in a leaf are similar if the fraction of tokens that match
    by position is at least ``similarity``. A template is recurring if it appears in at least ``min_documents`` distinct
    texts. Templates longer than ``passage_tokens`` tokens are unlikely to repeat by chance, so for those
    ``min_passage_documents`` is enough. Exact duplicates count once and are left to document-level deduplication.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 3
    passage_tokens: int = 50
    min_passage_documents: int = 2


DEFAULT_TREE = TemplateTree()


def remove_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = DEFAULT_TREE,
    keep_first: bool = False,
    count_column: str = "lines_removed",
) -> DataFrame:
    """Return all rows of ``docs`` with recurring template lines removed from ``text`` and counted in ``count_column``.

    With ``keep_first``, a template's lines are kept in the document with the smallest id (and its exact duplicates),
    so no template is removed from the corpus entirely. Lines are split on line feeds. Blank lines and null or empty
    texts are preserved. A line with no letters left after masking, such as a row of numbers, is compared unmasked.
    Duplicate rows get the same result. Other columns pass through, but an existing ``count_column`` is overwritten.
    """
    key_col = temp_column_name()
    line_nos_col = temp_column_name()
    with Workspace(docs.sparkSession, "templates") as workspace:
        lines = _assign_templates(docs, tree, workspace)
        recurring = lines.join(
            _prepare_shuffle_hash_lookup(
                _find_recurring_templates(lines, tree), workspace
            ),
            "template",
        )
        line_nos = collect_set("line_no")
        if keep_first:
            is_first = col("key.text_hash") == col("first.text_hash")
            line_nos = array_except(
                line_nos, collect_set(when(is_first, col("line_no")))
            )
        removals = cut_lineage(
            recurring.groupBy(col("key").alias(key_col))
            .agg(line_nos.alias(line_nos_col))
            .where(size(line_nos_col) > 0)
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), line_nos_col
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    # The one-element array binds the split text to a lambda variable, which avoids re-splitting it for each line.
    cleaned_text = get(transform(array(split("text", "\n")), join_remaining_lines), 0)
    has_removals = col(line_nos_col).isNotNull()
    updates = {
        "text": when(has_removals, cleaned_text).otherwise(col("text")),
        count_column: when(has_removals, size(line_nos_col))
        .otherwise(0)
        .cast("bigint"),
    }
    joined = docs.join(removals.hint("shuffle_hash"), row_key() == col(key_col), "left")
    return joined.withColumns(updates).drop(key_col, line_nos_col)


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Return each wildcard ``template`` that ``remove_recurring_lines`` would remove, with its distinct text count."""
    with Workspace(docs.sparkSession, "templates") as workspace:
        lines = _assign_templates(docs, tree, workspace)
        instances = lines.join(
            _prepare_shuffle_hash_lookup(
                _find_recurring_templates(lines, tree), workspace
            ),
            "template",
        )
        instances = instances.withColumn(
            "variable", explode_outer("variables")
        ).groupBy("template", "documents")
        variables = collect_set("variable").alias("variables")
        summary = instances.agg(F.min(struct("key", "line_no")).alias("at"), variables)
        examples_agg = collect_list(
            struct("at.line_no", "variables", "documents")
        ).alias("examples")
        examples = cut_lineage(
            summary.groupBy(col("at.key").alias("key")).agg(examples_agg)
        )
    texts = docs.select(
        row_key().alias("key"), split("text", "\n").alias("lines")
    ).join(examples, "key")
    texts = texts.select("lines", inline("examples"))
    texts = texts.select(
        get("lines", col("line_no")).alias("line"), "variables", "documents"
    )

    def mask_token(token: Column, index: Column) -> Column:
        return when(array_contains("variables", index), WILDCARD).otherwise(token)

    return _with_tokens(texts).select(
        array_join(transform("tokens", mask_token), " ").alias("template"), "documents"
    )


def _prepare_shuffle_hash_lookup(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize a join's smaller side. It grows with the corpus, so hint a shuffle hash join, which needs no sort."""
    return workspace.save(df).hint("shuffle_hash")


def _with_tokens(lines: DataFrame) -> DataFrame:
    line, masked = col("line"), col("masked")
    without_numbers = regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", WILDCARD)
    lines = lines.withColumn("masked", when(line.rlike("[0-9]"), without_numbers))
    form = when(masked.rlike(r"\p{L}"), masked).otherwise(line)
    return lines.withColumn("tokens", regexp_extract_all(form, lit(r"\S+"), 0))


def _max_differing_tokens(n_tokens: Column, tree: TemplateTree) -> Column:
    """Return how many tokens may differ between similar forms. The epsilon prevents an off-by-one from rounding."""
    return (n_tokens - ceil(n_tokens * tree.similarity - 1e-9)).cast("int")


def _min_document_count(n_tokens: Column, tree: TemplateTree) -> Column:
    passage_threshold = min(tree.min_passage_documents, tree.min_documents)
    return when(n_tokens > tree.passage_tokens, passage_threshold).otherwise(
        tree.min_documents
    )


def _parse_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with hashes of its ``leaf``, its ``form`` and each of its ``runs``."""
    texts = docs.select(row_key().alias("key"), "text")
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokens = col("tokens")
    n_tokens = size("tokens")
    lines = _with_tokens(lines.where(col("line").rlike(r"\S")))
    suffix_length = greatest(n_tokens - tree.depth, lit(0)).cast("bigint")
    lines = lines.withColumns(
        {"rest": suffix_length, "n_runs": _max_differing_tokens(n_tokens, tree) + 1}
    )

    def hash_run(index: Column) -> Column:
        start, end = (
            (col("rest") * boundary / col("n_runs")).cast("int")
            for boundary in (index, index + 1)
        )
        return F.hash(F.slice(tokens, start + (tree.depth + 1), end - start))

    return lines.select(
        "key",
        "line_no",
        xxhash64(n_tokens, F.slice(tokens, 1, tree.depth)).alias("leaf"),
        xxhash64(tokens).alias("form"),
        n_tokens.alias("size"),
        transform(sequence(lit(0), col("n_runs") - 1), hash_run).alias("runs"),
    )


def _assign_templates(
    docs: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Return ``(key, line_no, size, template, variables)``, where ``template`` is the hash of the leader form."""
    lines = workspace.save(_parse_lines(docs, tree))
    runs = workspace.save(_find_shared_runs(lines, tree, workspace))
    tokens = _prepare_shuffle_hash_lookup(
        _get_form_tokens(docs, lines, runs, workspace), workspace
    )
    members = _get_template_members(
        _link_similar_forms(runs, tokens, tree, workspace), workspace
    )
    joined = lines.join(
        _prepare_shuffle_hash_lookup(members, workspace), "form", "left"
    )
    template = coalesce("leader", "form").alias("template")
    return workspace.save(
        joined.select("key", "line_no", "size", template, "variables")
    )


def _find_shared_runs(
    lines: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Return ``(node, form, count)`` for each run shared, at the same position, with another form in the same leaf."""
    is_candidate_leaf = (count("*") >= _min_document_count(F.max("size"), tree)) & (
        F.min("form") != F.max("form")
    )
    leaves = _prepare_shuffle_hash_lookup(
        lines.groupBy("leaf")
        .agg(is_candidate_leaf.alias("is_fork"))
        .where("is_fork")
        .select("leaf"),
        workspace,
    )
    form_counts = workspace.save(
        lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "form", "runs").count()
    )
    runs = form_counts.select(
        "leaf", "form", "count", posexplode("runs").alias("run", "value")
    )
    runs = runs.select(xxhash64("leaf", "run", "value").alias("node"), "form", "count")
    shared_nodes = runs.groupBy("node").count().where("count > 1").select("node")
    return runs.join(
        _prepare_shuffle_hash_lookup(shared_nodes, workspace), "node", "left_semi"
    )


def _get_form_tokens(
    docs: DataFrame, lines: DataFrame, runs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(form, tokens)`` for the forms in ``runs``, hashing the tokens of one example line per form."""
    instances = lines.join(
        _prepare_shuffle_hash_lookup(runs.select("form").distinct(), workspace),
        "form",
        "left_semi",
    )
    examples = instances.groupBy("form").agg(
        F.min(struct("key", "line_no")).alias("at")
    )
    doc_examples = examples.groupBy(col("at.key").alias("key"))
    doc_examples = doc_examples.agg(
        collect_list(struct("form", "at.line_no")).alias("examples")
    )
    texts = docs.select(row_key().alias("key"), "text").join(
        _prepare_shuffle_hash_lookup(doc_examples, workspace), "key"
    )
    texts = texts.select(split("text", "\n").alias("lines"), "examples").select(
        "lines", inline("examples")
    )
    tokenized = _with_tokens(
        texts.select("form", get("lines", col("line_no")).alias("line"))
    )
    return tokenized.select(
        "form", transform("tokens", lambda token: F.hash(token)).alias("tokens")
    ).distinct()


def _filter_similar_pairs(
    pairs: DataFrame, tokens: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Keep the ``(form, rank)`` pairs whose forms are similar, adding their differing positions as ``variables``."""
    other_tokens = tokens.select(
        col("form").alias("other"), col("tokens").alias("other_tokens")
    )
    joined = (
        pairs.withColumn("other", col("rank.form"))
        .join(tokens, "form")
        .join(other_tokens, "other")
    )
    n_tokens = size("tokens")
    variables = F.filter(
        sequence(lit(0), n_tokens - 1),
        lambda i: get("tokens", i) != get("other_tokens", i),
    )
    similar = joined.where(size(variables) <= _max_differing_tokens(n_tokens, tree))
    return similar.select("form", "rank", variables.alias("variables"))


def _link_similar_forms(
    runs: DataFrame, tokens: DataFrame, tree: TemplateTree, workspace: Workspace
) -> DataFrame:
    """Link each form to the most frequent other form that is similar to it, as ``(form, leader, variables)``.

    Each run's candidates are checked in growing batches, most frequent first. A form stops searching a run once no
    remaining candidate can outrank its current leader, which avoids an all-pairs comparison in large templates.
    """
    ranked = runs.select("node", struct("count", "form").alias("rank"))
    row_num = row_number().over(Window.partitionBy("node").orderBy(desc("rank")))
    pending = runs
    best_matches = None
    offset = 0
    limit = FIRST_PROPOSALS
    while True:
        candidates = _prepare_shuffle_hash_lookup(
            ranked.withColumn("turn", row_num).where(
                f"turn <= {limit} AND turn > {offset}"
            ),
            workspace,
        )
        pairs = (
            pending.join(candidates, "node")
            .where("form != rank.form")
            .select("form", "rank")
            .distinct()
        )
        matches = _filter_similar_pairs(pairs, tokens, tree)
        matches = matches if best_matches is None else matches.unionByName(best_matches)
        matches = matches.groupBy("form").agg(
            F.max(struct("rank", "variables")).alias("best")
        )
        best_matches = workspace.save(matches.select("form", "best.*"))

        lowest_ranks = candidates.where(col("turn") == limit).select(
            "node", col("rank").alias("lowest")
        )
        pending = pending.join(lowest_ranks, "node").join(
            best_matches.hint("shuffle_hash"), "form", "left"
        )
        pending = workspace.save(
            pending.where("rank IS NULL OR rank < lowest").select("node", "form")
        )
        if pending.isEmpty():
            return best_matches.select(
                "form", col("rank.form").alias("leader"), "variables"
            )
        ranked = ranked.join(
            _prepare_shuffle_hash_lookup(pending.select("node").distinct(), workspace),
            "node",
            "left_semi",
        )
        offset, limit = limit, limit * PROPOSAL_GROWTH


def _get_template_members(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(form, leader, variables)`` for each template's followers and leader, even if that leader follows another.

    When two forms are each other's leader, a template of only those two is a subset of the other and is dropped.
    """
    groups = links.groupBy("leader").agg(
        count("*").alias("followers"), F.min("form").alias("follower")
    )
    leader_links = links.select(
        col("form").alias("leader"), col("leader").alias("followed")
    ).hint("shuffle_hash")
    groups = workspace.save(
        groups.join(leader_links, "leader").withColumn(
            "weight", struct("followers", "leader")
        )
    )
    weights = groups.select(
        col("leader").alias("followed"), col("weight").alias("other")
    ).hint("shuffle_hash")
    redundant = (
        groups.where("followers = 1 AND follower = followed")
        .join(weights, "followed")
        .where("weight < other")
    )
    members = links.unionByName(
        groups.select(col("leader").alias("form"), "leader"), allowMissingColumns=True
    )
    return members.join(
        _prepare_shuffle_hash_lookup(redundant.select("leader"), workspace),
        "leader",
        "left_anti",
    )


def _find_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(template, documents, first)`` per recurring template, where ``first`` is its first document's key."""
    texts = lines.groupBy("template", "size", col("key.text_hash").alias("text_hash"))
    texts = texts.agg(F.min("key.doc_id").alias("doc_id")).groupBy("template", "size")
    doc_counts = texts.agg(
        count("*").alias("documents"),
        F.min(struct("doc_id", "text_hash")).alias("first"),
    )
    return doc_counts.where(
        col("documents") >= _min_document_count(col("size"), tree)
    ).drop("size")
