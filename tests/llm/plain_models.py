"""Reference Katz and Kneser-Ney models using the textbook recursions over count dictionaries."""

import math
from collections import Counter, defaultdict
from functools import cache

from tests.llm.texts import ascii_lower, split_words

BOUNDARY_TOKEN = " "


def extract_ngrams(text, order):
    tokens = (
        [BOUNDARY_TOKEN] * (order - 1)
        + split_words(ascii_lower(text))
        + [BOUNDARY_TOKEN]
    )
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, texts, order, continuations):
        self.order = order
        counts = {
            order: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                is_text_start = n > 1 and ngram[1] == BOUNDARY_TOKEN
                counts[n][ngram[1:]] += (
                    1 if continuations and not is_text_start else count
                )
        self.types = {n: Counter(counts[n].values()) for n in counts}
        self.after = defaultdict(dict)
        for ngram_counts in counts.values():
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    def score(self, text):
        ngrams = extract_ngrams(text, self.order)
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )


class ReferenceKatz(ReferenceModel):
    def __init__(self, texts, order, min_count):
        super().__init__(texts, order, continuations=False)
        self.min_count = min_count

    def discounted(self, n, count):
        count_of_counts = self.types[n]
        if count > 5:
            return count
        try:
            correction = 6 * count_of_counts[6] / count_of_counts[1]
            ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - correction
            ) / (1 - correction)
        except ZeroDivisionError:
            ratio = 0
        return count * ratio if 0 < ratio < 1 else count - 0.5

    @cache
    def listed(self, context):
        n = len(context) + 1
        next_word_counts = self.after[context]
        discounted_counts = {
            w: self.discounted(n, c)
            for w, c in next_word_counts.items()
            if n < 3 or c >= self.min_count
        }
        total = sum(next_word_counts.values())
        total += sum(discounted_counts.values()) == total
        probabilities = {
            word: count / total for word, count in discounted_counts.items()
        }
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in discounted_counts)
            if context
            else 0
        )
        return probabilities, (1 - sum(probabilities.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        probabilities, backoff_weight = self.listed(context)
        if word in probabilities:
            return probabilities[word]
        return (
            backoff_weight * self.probability(context[1:], word)
            if context
            else backoff_weight
        )


class ReferenceKneserNey(ReferenceModel):
    def __init__(self, texts, order):
        super().__init__(texts, order, continuations=True)

    def discount(self, n, count):
        count_of_counts = self.types[n]
        count = min(count, 3)
        try:
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = (
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
            )
        except ZeroDivisionError:
            estimate = 0
        return estimate if 0 < estimate < count else count / 2

    @cache
    def totals(self, context):
        counts = self.after[context].values()
        return sum(counts), sum(
            self.discount(len(context) + 1, count) for count in counts
        )

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        count, (total, total_discount) = self.after[context].get(word, 0), self.totals(
            context
        )
        if not total:
            return lower_order_prob
        return (
            count
            - self.discount(len(context) + 1, count)
            + total_discount * lower_order_prob
        ) / total
