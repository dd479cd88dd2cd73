"""Reference model for incremental API polling, replaying recorded responses sequentially."""

from datetime import UTC, datetime


def api_incremental_pull(tables):
    responses = {
        (r.partner_id, r.span_start, r.page, r.attempt): r for r in tables.api_responses
    }

    def fetch_with_retries(*request):
        attempts = (responses.get((*request, attempt)) for attempt in (1, 2, 3, 4))
        final_response = next(
            (r for r in attempts if r and r.status_code in (200, *range(400, 411))),
            None,
        )
        return (
            final_response
            if final_response and final_response.status_code == 200
            else None
        )

    for partner_id in {key[0] for key in responses}:
        watermark = datetime(2025, 3, 1, tzinfo=UTC)
        pages = []
        while response := fetch_with_retries(partner_id, watermark, len(pages) + 1):
            pages.append(response)
            if response.has_more:
                continue
            if not response.span_end or response.span_end <= watermark:
                break
            for page in filter(lambda page: page.body, pages):
                for numbered_line in enumerate(
                    page.body.removesuffix("\n").split("\n"), start=1
                ):
                    yield partner_id, watermark, page.page, *numbered_line
            watermark, pages = response.span_end, []
