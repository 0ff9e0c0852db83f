"""Student ability and question difficulty on one scale: a Rasch model with standard normal priors.

A student answers a question correctly with probability ``logistic(ability - difficulty)``. There is a
parameter for every student and question, too many for Spark ML, which keeps a model on one machine.
The parameters are therefore stored in a table and fitted by preconditioned conjugate gradients. Each
iteration is one pass over the responses, and only a few aggregates are collected to the driver.

A student's responses to a block of 64 question ids are packed into one row. Each iteration shuffles
these packed rows to join the parameters, and unpacks them only between the last join and the aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.id_sets import id_bit, id_block, id_rank
from scorelake.functions.measures import logistic
from scorelake.operators.frames import union_by_name
from scorelake.operators.joins import lookup
from scorelake.session import write_scratch_table

TOLERANCE = 0.01
MAX_STEPS = 500

# The ``side`` column holds the sign of the parameter in the log-odds.
_STUDENT, _QUESTION = 1, -1
_PARAMETER_KEY = ("side", "entity_id")
_RESPONSE_BLOCK_KEY = ("block", "student_id")


def estimate_abilities_and_difficulties(
    interactions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per student and per question, with an ``estimate`` within ``tolerance`` of the optimum.

    The prior makes the Hessian diagonally dominant by a margin of one. The largest absolute gradient
    therefore bounds every parameter's distance from the optimum, and serves as the convergence criterion.
    """
    packed_responses = write_scratch_table(_pack_responses(interactions))
    totals = _explode_by_parameter(_unpack_responses(packed_responses)).groupBy(
        *_PARAMETER_KEY
    )
    totals = totals.agg(
        F.count("*").alias("responses"), F.sum("correct").alias("correct_responses")
    )
    newton_step = (
        F.col("side")
        * (F.col("correct_responses") - F.col("responses") / 2)
        / (F.col("responses") / 4 + 1)
    )
    initial_state = write_scratch_table(
        totals.withColumns({"estimate": F.lit(0.0), "direction": newton_step})
    )

    parameters = initial_state.select(*_PARAMETER_KEY, "estimate", "direction")
    for _ in range(MAX_STEPS):
        derivatives = write_scratch_table(
            _compute_derivatives(packed_responses, parameters)
        )
        step_stats = derivatives.agg(*_step_aggregates()).first().asDict()
        if (step_stats["largest_slope"] or 0.0) <= tolerance:
            kind = (
                F.when(F.col("side") == _STUDENT, "student")
                .otherwise("question")
                .alias("kind")
            )
            fitted = initial_state.drop("estimate").join(
                derivatives, list(_PARAMETER_KEY)
            )
            return fitted.select(
                kind, "entity_id", "responses", "correct_responses", "estimate"
            )
        parameters = _conjugate_gradient_step(derivatives, step_stats)
    raise RuntimeError(
        f"the estimates did not come within {tolerance} in {MAX_STEPS} steps"
    )


def _pack_responses(interactions: DataFrame) -> DataFrame:
    """Pack responses into ``marks`` arrays, each encoded as the question's offset in its block, plus 64 if correct."""
    response_code = (
        F.col("question_id").bitwiseAND(63) + 64 * F.col("is_correct").cast("int")
    ).cast("tinyint")
    encoded = interactions.select(
        id_block("question_id").alias("block"),
        "student_id",
        response_code.alias("mark"),
    )
    # Repartition first: a group's responses are spread across tasks, so partial aggregation would only widen the rows.
    return (
        encoded.repartition(*_RESPONSE_BLOCK_KEY)
        .groupBy(*_RESPONSE_BLOCK_KEY)
        .agg(F.collect_list("mark").alias("marks"))
    )


def _unpack_responses(packed_responses: DataFrame) -> DataFrame:
    question_id = F.shiftleft("block", 6) + F.col("mark").bitwiseAND(63)
    exploded = packed_responses.withColumn("mark", F.explode("marks"))
    return exploded.withColumns(
        {"question_id": question_id, "correct": (F.col("mark") >= 64).cast("int")}
    )


def _explode_by_parameter(responses: DataFrame) -> DataFrame:
    """Explode each response into two rows, one for its student and one for its question."""
    entity_id = F.when(F.col("side") == _STUDENT, F.col("student_id")).otherwise(
        F.col("question_id")
    )
    return responses.withColumn(
        "side", F.explode(F.lit([_STUDENT, _QUESTION]))
    ).withColumn("entity_id", entity_id)


def _compute_derivatives(
    packed_responses: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Compute the log-posterior's derivatives for each parameter at the current estimates.

    ``slope`` is the gradient, ``curvature`` is the diagonal of the negative Hessian, and ``bend`` is
    the product of the negative Hessian and the search direction.
    """
    students, questions = (
        parameters.filter(F.col("side") == side) for side in (_STUDENT, _QUESTION)
    )
    students = students.select(
        F.col("entity_id").alias("student_id"), "estimate", "direction"
    )
    question_blocks = questions.groupBy(id_block("entity_id").alias("block")).agg(
        F.bit_or(id_bit("entity_id")).alias("ids"),
        F.sort_array(
            F.collect_list(F.struct("entity_id", "estimate", "direction"))
        ).alias("questions"),
    )
    question = F.get("questions", id_rank("ids", "question_id") - 1)
    probability = F.col("chance")
    variance = probability * (1 - probability)
    scored = _unpack_responses(
        lookup(
            lookup(packed_responses, students, "student_id"), question_blocks, "block"
        )
    ).withColumns(
        {
            "chance": logistic(F.col("estimate") - question["estimate"]),
            "movement": F.col("direction") - question["direction"],
        }
    )
    likelihood = _explode_by_parameter(scored).select(
        *_PARAMETER_KEY,
        (F.col("side") * (F.col("correct") - probability)).alias("slope"),
        variance.alias("curvature"),
        (F.col("side") * variance * F.col("movement")).alias("bend"),
    )
    prior = parameters.withColumns(
        {
            "slope": -F.col("estimate"),
            "curvature": F.lit(1.0),
            "bend": F.col("direction"),
        }
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in prior.columns if name not in _PARAMETER_KEY
    )
    return union_by_name([likelihood, prior]).groupBy(*_PARAMETER_KEY).agg(*sum_exprs)


def _step_aggregates() -> list[Column]:
    gradient, hessian_diagonal, hessian_product, direction = map(
        F.col, ("slope", "curvature", "bend", "direction")
    )
    return [
        F.max(F.abs(gradient)).alias("largest_slope"),
        F.sum(direction * gradient).alias("direction_slope"),
        F.sum(direction * hessian_product).alias("direction_bend"),
        F.sum(hessian_product * gradient / hessian_diagonal).alias("bend_slope"),
        F.sum(hessian_product * hessian_product / hessian_diagonal).alias("bend_bend"),
        F.avg("estimate").alias("mean_estimate"),
        F.avg(direction).alias("mean_direction"),
    ]


def _conjugate_gradient_step(
    derivatives: DataFrame, step_stats: dict[str, float]
) -> DataFrame:
    """Take the optimal step along the search direction and compute the next conjugate direction.

    Shifting all estimates by a constant affects only the prior, which is maximised at a mean of zero.
    Centring them explicitly removes the slowest-converging component. If the direction vanishes, as
    happens with very regular responses, the search restarts from the gradient.
    """
    step_size = beta = 0.0
    if step_stats["direction_bend"] > 0:
        step_size = step_stats["direction_slope"] / step_stats["direction_bend"]
        beta = (
            step_size * step_stats["bend_bend"] - step_stats["bend_slope"]
        ) / step_stats["direction_bend"]
    mean = step_stats["mean_estimate"] + step_size * step_stats["mean_direction"]
    next_gradient = F.col("slope") - step_size * F.col("bend")
    return derivatives.select(
        *_PARAMETER_KEY,
        (F.col("estimate") + step_size * F.col("direction") - mean).alias("estimate"),
        (next_gradient / F.col("curvature") + beta * F.col("direction")).alias(
            "direction"
        ),
    )
