-- Distinct channel and campaign pairs with line counts.
SELECT channel, channel_campaigns, count(*) AS rows FROM conformed GROUP BY channel, channel_campaigns
