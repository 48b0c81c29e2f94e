"""Mean and standard deviation of integers, computed from sums that aggregate exactly."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.numbers import exact_product, ratio


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of one or more integers.

    Integer arithmetic keeps boundary cases, such as a value exactly three standard deviations away,
    independent of partitioning. The sums are first centred on the integer part of the mean, so
    outlier detection stays exact even when the uncentred products would exceed 38 digits.
    """

    count: Column
    total: Column
    squares: Column
    sample: bool = False

    @cached_property
    def mean(self) -> Column:
        return ratio(self.total, self.count)

    @cached_property
    def deviation(self) -> Column:
        """The sample or population standard deviation, depending on ``sample``."""
        approx_numerator = (
            self._centred.cast("double") * self.count - self._rest_squared
        )
        exact_numerator = exact_product(self._centred, self.count) - self._rest_squared
        variance_numerator = F.coalesce(
            exact_numerator.cast("double"), approx_numerator
        )
        return F.sqrt(variance_numerator / self.count / self._freedom)

    def is_outlier(self, value: Column, num_stddevs: int) -> Column:
        """Check whether ``value`` is strictly over ``num_stddevs`` standard deviations from the mean.

        After clearing denominators, this is a sign test on a polynomial in the count, evaluated with
        Horner's rule. If a step overflows, the previous step dominates the remaining terms and
        determines the sign. Only the sum of squares times ``num_stddevs**2`` must fit in 38 digits.
        """
        offset = value - self._whole_mean
        distance_term = exact_product(
            exact_product(offset, self.count) - 2 * self._rest, offset
        )
        remainder_term = self._rest_squared * (1 + num_stddevs**2)
        lower_coefficients = (
            [remainder_term - distance_term, -self._rest_squared]
            if self.sample
            else [remainder_term]
        )
        horner_steps = [distance_term - self._centred * num_stddevs**2]
        for coefficient in lower_coefficients:
            horner_steps.append(
                F.try_add(exact_product(horner_steps[-1], self.count), coefficient)
            )
        # Only an extreme outlier overflows the first step too, so default to a positive sign.
        return F.coalesce(*reversed(horner_steps), F.lit(1)) > 0

    def inliers(self, num_stddevs: int) -> tuple[Column, Column]:
        """Return the smallest and largest integers that are not outliers."""

        def compute_bound(sign: int) -> Column:
            nearest = F.rint(self.mean + self.deviation * (sign * num_stddevs)).cast(
                "bigint"
            )
            return nearest - self.is_outlier(nearest, num_stddevs).cast("int") * sign

        return compute_bound(-1), compute_bound(1)

    @cached_property
    def _freedom(self) -> Column:
        return self.count - 1 if self.sample else self.count

    @cached_property
    def _whole_mean(self) -> Column:
        return F.call_function("div", self.total, self.count)

    @cached_property
    def _rest(self) -> Column:
        """The sum of deviations from the integer part of the mean."""
        return self.total % self.count

    @cached_property
    def _rest_squared(self) -> Column:
        return exact_product(self._rest, self._rest)

    @cached_property
    def _centred(self) -> Column:
        """The sum of squared deviations from the integer part of the mean."""
        return self.squares - exact_product(self.total + self._rest, self._whole_mean)
