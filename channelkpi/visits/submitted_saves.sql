-- Every submission of a capture, under the dealer of its request path.
-- uses: parsed_saves
SELECT path_dealer_code AS dealer_code, received_at
FROM parsed_saves
WHERE source = 'capture' AND outcome = 'accepted' AND status = 'submitted'
